-- Step: each stored job with the names of its company, primary country, skills and countries.
SELECT jobs.*, company_name, country_name AS primary_country,
    coalesce((SELECT list(skill_name ORDER BY skill_name) FROM job_skills JOIN skills USING (skill_id)
              WHERE job_skills.job_id = jobs.job_id), []) AS skills,
    coalesce((SELECT list(country_name ORDER BY country_name) FROM job_locations JOIN locations USING (location_id)
              WHERE job_locations.job_id = jobs.job_id), []) AS countries
FROM jobs
LEFT JOIN companies USING (company_id)
LEFT JOIN locations ON location_id = primary_location_id
