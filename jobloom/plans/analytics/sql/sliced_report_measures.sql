WITH described AS (
    SELECT *, salary_avg_usd_annual AS pay,
        (SELECT count(*) FROM job_skills WHERE job_id = job.job_id) AS n_skills,
        (SELECT count(*) FROM job_locations WHERE job_id = job.job_id) AS n_countries
    FROM $named_jobs AS job
), selected AS (
    SELECT 'all' AS selection, * FROM described
    UNION ALL
    SELECT 'company', * FROM described WHERE company_name = 'Brightquill Staffing'
    UNION ALL
    SELECT 'sliced', * FROM described
    WHERE list_has_any(countries, ['Veloria', 'Caldovia']) AND list_has_any(skills, ['SQL', 'Python'])
        AND experience_level IN ('Mid Level', 'Senior Level') AND work_setup IN ('Remote', 'Hybrid')
        AND posting_date BETWEEN '2025-01-01' AND '2026-03-31'
)
SELECT selection, count(job_id) AS total_jobs,
    count(DISTINCT [company_id]) FILTER (job_id IS NOT NULL) AS total_companies,
    count(pay) AS jobs_with_salary, count(pay) / nullif(total_jobs, 0) AS salary_coverage,
    avg(pay) AS avg_salary, median(pay) AS median_salary,
    min(salary_min_usd_annual) AS min_salary, max(salary_max_usd_annual) AS max_salary,
    count(*) FILTER (work_setup = 'Remote') AS remote_jobs, remote_jobs / nullif(total_jobs, 0) AS remote_share,
    count(*) FILTER (work_setup = 'Hybrid') AS hybrid_jobs,
    count(*) FILTER (employment_type = 'FULL_TIME') / nullif(total_jobs, 0) AS full_time_share,
    count(*) FILTER (n_countries > 1) / nullif(total_jobs, 0) AS multi_country_share, avg(n_skills) AS avg_skills
FROM (VALUES ('all'), ('company'), ('sliced')) AS selections(selection) LEFT JOIN selected USING (selection)
GROUP BY selection
