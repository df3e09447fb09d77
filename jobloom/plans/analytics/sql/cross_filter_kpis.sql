SELECT experience_level, work_setup, country, count(*) AS total_jobs, count(DISTINCT company_id) AS total_companies,
    avg(pay) AS avg_salary_usd, median(pay) AS median_salary_usd, count(pay) / count(*) AS salary_coverage,
    count(*) FILTER (remote) / count(*) AS remote_share
FROM $filtered_jobs
GROUP BY ALL
