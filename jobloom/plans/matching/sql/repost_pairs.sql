SELECT a.job_id AS job_id_a, b.job_id AS job_id_b, a.company_name AS company_a, b.company_name AS company_b,
    distance AS name_distance
FROM $linked_jobs
WHERE a.job_id < b.job_id AND a.company_id <> b.company_id
