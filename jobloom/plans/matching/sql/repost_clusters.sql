WITH RECURSIVE links AS (
    SELECT a.job_id AS here, b.job_id AS there FROM $linked_jobs
), reached(job_id, here) AS (
    SELECT job_id, job_id FROM jobs
    UNION
    SELECT job_id, there FROM reached JOIN links USING (here)
)
SELECT job_id, min(here) AS cluster_id, count(*) AS cluster_size, job_id = min(here) AS keep
FROM reached
GROUP BY job_id
