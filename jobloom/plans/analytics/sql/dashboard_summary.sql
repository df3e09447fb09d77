WITH by_company AS (
    SELECT company_name AS name, count(*) AS n FROM jobs JOIN companies USING (company_id) GROUP BY ALL
), by_country AS (
    SELECT country_name AS name, count(*) AS n FROM job_locations JOIN locations USING (location_id) GROUP BY ALL
), by_skill AS (
    SELECT skill_name AS name, count(*) AS n FROM job_skills JOIN skills USING (skill_id) GROUP BY ALL
)
SELECT count(*) AS total_jobs,
    (SELECT count(*) FROM by_company) AS total_companies,
    (SELECT count(*) FROM by_country) AS total_countries,
    (SELECT count(*) FROM by_skill) AS total_skills_tracked,
    round_even(avg(salary_avg_usd_annual), 0) AS avg_salary_usd,
    round_even(median(salary_avg_usd_annual), 0) AS median_salary_usd,
    round_even(1000 * count(salary_avg_usd_annual) / nullif(count(*), 0), 0) / 10 AS salary_coverage_pct,
    round_even(1000 * count(*) FILTER (work_setup = 'Remote') / nullif(count(*), 0), 0) / 10 AS remote_pct,
    count(*) FILTER (work_setup = 'Hybrid') AS hybrid_count,
    min(posting_date) AS date_range_start,
    max(posting_date) AS date_range_end,
    (SELECT name FROM by_skill ORDER BY n DESC, name LIMIT 1) AS top_skill,
    (SELECT name FROM by_company ORDER BY n DESC, name LIMIT 1) AS top_company,
    (SELECT name FROM by_country ORDER BY n DESC, name LIMIT 1) AS top_country
FROM jobs
