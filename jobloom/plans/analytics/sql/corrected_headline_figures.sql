WITH bases(basis, with_reposts, with_any_pay) AS (
    VALUES ('as_stored', true, true), ('without_reposts', false, true),
        ('without_implausible_pay', true, false), ('without_both', false, false)
), counted AS (
    SELECT basis, if(with_any_pay OR salary_avg_usd_annual BETWEEN 15000 AND 300000, salary_avg_usd_annual, NULL) AS pay
    FROM jobs JOIN $repost_clusters USING (job_id) JOIN bases ON with_reposts OR keep
)
SELECT basis, count(*) AS total_jobs, count(pay) AS n_salaried, avg(pay) AS avg_salary_usd,
    median(pay) AS median_salary_usd
FROM counted
GROUP BY basis
