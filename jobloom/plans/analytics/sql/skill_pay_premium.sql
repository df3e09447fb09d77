SELECT skill_name AS skill, count(*) AS postings, count(*) / (SELECT count(*) FROM jobs) AS market_share,
    count(salary_avg_usd_annual) AS n_salaried, avg(salary_avg_usd_annual) AS avg_salary_usd,
    avg_salary_usd / (SELECT nullif(avg(salary_avg_usd_annual), 0) FROM jobs) - 1 AS premium
FROM jobs JOIN job_skills USING (job_id) JOIN skills USING (skill_id)
GROUP BY skill_name
HAVING n_salaried >= 3
