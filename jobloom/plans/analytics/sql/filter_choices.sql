SELECT 'experience' AS filter_name, experience_level AS value, count(*) AS postings
FROM jobs WHERE experience_level <> '' GROUP BY ALL
UNION ALL
SELECT 'setup', work_setup, count(*) FROM jobs WHERE work_setup <> '' GROUP BY ALL
UNION ALL
SELECT 'company', company_name, count(job_url) FROM companies LEFT JOIN jobs USING (company_id) GROUP BY ALL
UNION ALL
SELECT 'country', country_name, count(job_url)
FROM locations LEFT JOIN job_locations USING (location_id) LEFT JOIN jobs USING (job_id) GROUP BY ALL
UNION ALL
SELECT 'skill', skill_name, count(job_url)
FROM skills LEFT JOIN job_skills USING (skill_id) LEFT JOIN jobs USING (job_id) GROUP BY ALL
