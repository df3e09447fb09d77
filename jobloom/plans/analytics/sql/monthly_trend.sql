SELECT strftime(posting_date, '%Y-%m') AS posting_month, count(*) AS postings
FROM jobs
WHERE posting_date IS NOT NULL
GROUP BY ALL
