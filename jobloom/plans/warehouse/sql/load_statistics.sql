WITH postings AS (
    SELECT count(*) AS accepted, count(job_id) AS known, (SELECT count(*) FROM $first_records) - count(*) AS refused
    FROM $accepted_records LEFT JOIN jobs USING (job_url)
), new_names AS (
    FROM $dimensions_after_load WHERE created
)
SELECT 1 AS load_no, accepted - known AS new_jobs, known AS updated_jobs, refused AS rejected_jobs,
    (SELECT count(*) FROM new_names WHERE dimension = 'company') AS companies_created,
    (SELECT count(*) FROM new_names WHERE dimension = 'skill') AS skills_created,
    (SELECT count(*) FROM new_names WHERE dimension = 'location') AS locations_created
FROM postings
UNION ALL
SELECT 2, 0, accepted, refused, 0, 0, 0 FROM postings
