SELECT experience_level, round(avg(salary_avg_usd_annual)) AS avg_salary_usd,
    count(salary_avg_usd_annual) AS n_salaried_postings, count(*) AS n_total_postings
FROM jobs
GROUP BY experience_level
