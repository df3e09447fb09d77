WITH selected AS (
    SELECT *, count(*) OVER (PARTITION BY experience_level, work_setup, country) AS total FROM $filtered_jobs
)
SELECT experience_level, work_setup, country,
    (row_number() OVER (PARTITION BY experience_level, work_setup, country ORDER BY count(*) DESC, skill_name))::INT
        AS rank,
    skill_name AS skill, count(*) AS postings, count(*) / total AS share
FROM selected JOIN job_skills USING (job_id) JOIN skills USING (skill_id)
GROUP BY experience_level, work_setup, country, skill_name, total
QUALIFY rank <= 10
