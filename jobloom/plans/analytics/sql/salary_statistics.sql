SELECT (SELECT count(*) FROM jobs) AS total_jobs, count(*) AS n_salaried,
    round_even(avg(pay), 0) AS mean_pay, round_even(stddev_samp(pay), 0) AS std_pay, round_even(min(pay), 0) AS min_pay,
    round_even(quantile_cont(pay, 0.25), 0) AS q25, round_even(quantile_cont(pay, 0.5), 0) AS q50,
    round_even(quantile_cont(pay, 0.75), 0) AS q75, round_even(max(pay), 0) AS max_pay
FROM $paid_jobs
