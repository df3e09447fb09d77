SELECT count(*) AS n_jobs, if(count(DISTINCT place) > 1 AND count(DISTINCT pay) > 1, corr(place, pay), NULL)
    AS pearson_r
FROM (
    SELECT pay, list_position(['Entry Level', 'Mid Level', 'Senior Level', 'Lead/Principal'], experience_level) AS place
    FROM $paid_jobs
)
WHERE place IS NOT NULL
