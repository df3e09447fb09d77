SELECT job_id, job_title, company_name, salary_avg_usd_annual, job_url, count(*) OVER () AS total_hits,
    (SELECT count(*) FROM jobs) AS total_jobs
FROM jobs LEFT JOIN companies USING (company_id)
WHERE experience_level = 'Senior Level' AND work_setup = 'Remote'
    AND concat(job_title, ' ', company_name) ILIKE '%analy%'
ORDER BY job_id
LIMIT 300
