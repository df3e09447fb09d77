SELECT strftime(posting_date, '%Y-%m') AS posting_month, experience_level, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY posting_month) AS share_of_month
FROM jobs
WHERE posting_date IS NOT NULL
GROUP BY posting_month, experience_level
