SELECT experience_level, count(*) AS n_salaried, count(*) - count(plausible) AS n_flagged,
    avg(pay) AS mean_all, median(pay) AS median_all, avg(plausible) AS mean_plausible,
    median(plausible) AS median_plausible
FROM (SELECT *, if(pay BETWEEN 15000 AND 300000, pay, NULL) AS plausible FROM $paid_jobs)
GROUP BY experience_level
