WITH spans AS (
    SELECT posting_date, coalesce(valid_through, 'infinity') AS valid_through
    FROM jobs
    WHERE posting_date <= coalesce(valid_through, 'infinity')
), days AS (
    SELECT unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT day, count(*) FILTER (posting_date = day) AS opened, count(*) FILTER (valid_through = day) AS last_day,
    count(posting_date) AS open_postings
FROM days LEFT JOIN spans ON day BETWEEN posting_date AND valid_through
GROUP BY day
