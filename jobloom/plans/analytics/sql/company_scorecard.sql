WITH reach AS (
    SELECT company_id, count(DISTINCT location_id) AS countries
    FROM jobs JOIN job_locations USING (job_id) JOIN locations USING (location_id)
    GROUP BY company_id
), favourites AS (
    SELECT company_id, skill_name AS top_skill
    FROM jobs JOIN job_skills USING (job_id) JOIN skills USING (skill_id)
    GROUP BY company_id, skill_name
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, skill_name) = 1
)
SELECT company_name, count(*) AS postings, avg(salary_avg_usd_annual) AS avg_salary_usd,
    coalesce(countries, 0) AS countries, top_skill
FROM jobs JOIN companies USING (company_id) LEFT JOIN reach USING (company_id) LEFT JOIN favourites USING (company_id)
GROUP BY ALL
