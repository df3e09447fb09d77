WITH boxes AS (
    SELECT experience_level, quantile_cont(pay, 0.25) AS q1, median(pay) AS median, quantile_cont(pay, 0.75) AS q3
    FROM $paid_jobs
    GROUP BY experience_level
), judged AS (
    SELECT *, pay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM $paid_jobs JOIN boxes USING (experience_level)
)
SELECT experience_level, count(*) AS n_salaried, q1, median, q3, min(pay) FILTER (inside) AS whisker_low,
    max(pay) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY experience_level, q1, median, q3
