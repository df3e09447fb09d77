SELECT country_name, count(*) AS postings,
    count(*) / (SELECT nullif(count(*), 0) FROM jobs) AS share_of_postings,
    count(*) / sum(count(*)) OVER () AS share_of_mentions,
    count(salary_avg_usd_annual) AS n_salaried, avg(salary_avg_usd_annual) AS avg_salary_usd
FROM job_locations JOIN locations USING (location_id) LEFT JOIN jobs USING (job_id)
GROUP BY country_name
