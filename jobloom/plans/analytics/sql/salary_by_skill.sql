SELECT skill_name, round(avg(pay)) AS avg_salary_usd, round(min(pay)) AS min_salary_usd,
    round(max(pay)) AS max_salary_usd, count(*) AS n_salaried_postings
FROM $paid_jobs JOIN job_skills USING (job_id) JOIN skills USING (skill_id)
GROUP BY skill_name
HAVING count(*) >= 3
