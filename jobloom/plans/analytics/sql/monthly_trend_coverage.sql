WITH covered AS (
    SELECT DISTINCT snapshot_date - unnest(range(29))::INT AS day FROM $snapshot_age_profile
)
SELECT year_month AS posting_month, coalesce(any_value(postings), 0) AS postings, count(day) / count(*) AS coverage
FROM $date_dimension
LEFT JOIN covered ON day = date
LEFT JOIN $monthly_trend AS trend ON trend.posting_month = year_month
GROUP BY year_month
