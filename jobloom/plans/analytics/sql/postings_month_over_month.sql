WITH months AS (
    SELECT DISTINCT year_month AS posting_month, coalesce(postings, 0) AS postings
    FROM $date_dimension LEFT JOIN $monthly_trend ON posting_month = year_month
)
SELECT *, lag(postings) OVER in_order AS previous_postings,
    (postings - previous_postings) / nullif(previous_postings, 0) AS mom_change,
    (sum(postings) OVER in_order)::BIGINT AS cumulative_postings
FROM months
WINDOW in_order AS (ORDER BY posting_month)
