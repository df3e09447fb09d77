WITH figures AS (
    SELECT skill_name AS skill, count(*) AS postings,
        round_even(1000 * count(*) / (SELECT nullif(count(*), 0) FROM jobs), 0) / 10 AS pct,
        round_even(avg(salary_avg_usd_annual), 0) AS avg_salary, nullif(count(salary_avg_usd_annual), 0) AS n_salaried
    FROM job_skills JOIN skills USING (skill_id) LEFT JOIN jobs USING (job_id)
    GROUP BY skill_name
)
SELECT *, CASE WHEN avg_salary IS NOT NULL THEN concat(
    if(postings >= (SELECT median(postings) FROM figures WHERE avg_salary IS NOT NULL), 'high', 'low'), '_demand_',
    if(avg_salary >= (SELECT median(avg_salary) FROM figures), 'high', 'low'), '_pay'
) END AS quadrant
FROM figures
