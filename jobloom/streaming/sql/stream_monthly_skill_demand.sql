WITH dated AS (
    SELECT strftime(day, '%Y-%m') AS posting_month, skills, count(*) OVER (PARTITION BY posting_month) AS in_month
    FROM $tidied_records JOIN $valid_times ON text = posting_date
)
SELECT posting_month, skill, count(*) AS postings, count(*) / in_month AS share
FROM (SELECT *, unnest(skills) AS skill FROM dated)
GROUP BY posting_month, skill, in_month
