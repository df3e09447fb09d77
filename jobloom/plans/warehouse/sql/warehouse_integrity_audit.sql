SELECT 'job_company' AS check_name, count(*) AS checked, count(*) - count(company_name) AS violations
FROM jobs LEFT JOIN companies USING (company_id) WHERE company_id IS NOT NULL
UNION ALL
SELECT 'job_primary_location', count(primary_location_id), count(primary_location_id) - count(location_id)
FROM jobs LEFT JOIN locations ON location_id = primary_location_id
UNION ALL
SELECT 'primary_in_bridge', count(primary_location_id), count(primary_location_id) - count(location_id)
FROM jobs LEFT JOIN job_locations ON job_locations.job_id = jobs.job_id AND location_id = primary_location_id
UNION ALL
SELECT 'skill_link_job', count(*), count(*) - count(job_url) FROM job_skills LEFT JOIN jobs USING (job_id)
UNION ALL
SELECT 'skill_link_skill', count(*), count(*) - count(skill_name) FROM job_skills LEFT JOIN skills USING (skill_id)
UNION ALL
SELECT 'location_link_job', count(*), count(*) - count(job_url) FROM job_locations LEFT JOIN jobs USING (job_id)
UNION ALL
SELECT 'location_link_location', count(*), count(*) - count(country_name)
FROM job_locations LEFT JOIN locations USING (location_id)
UNION ALL
SELECT 'company_used', count(*), (SELECT count(*) FROM companies ANTI JOIN jobs USING (company_id)) FROM companies
