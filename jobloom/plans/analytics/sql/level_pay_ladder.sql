SELECT experience_level,
    list_position(['Entry Level', 'Mid Level', 'Senior Level', 'Lead/Principal', 'Not Specified'], experience_level)
        AS level_no,
    count(*) AS n_salaried, round_even(avg(pay), 0) AS avg_salary, round_even(median(pay), 0) AS median_salary,
    round_even(min(pay), 0) AS min_salary, round_even(max(pay), 0) AS max_salary,
    avg(pay) / (SELECT nullif(avg(pay), 0) FROM $paid_jobs WHERE experience_level = 'Entry Level') AS ratio_to_entry
FROM $paid_jobs
GROUP BY experience_level
HAVING level_no IS NOT NULL
