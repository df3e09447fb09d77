SELECT attribute, value, count(*) AS postings, count(*) / (SELECT count(*) FROM jobs) AS share
FROM (
    SELECT 'experience_level' AS attribute, experience_level AS value FROM jobs
    UNION ALL SELECT 'work_setup', work_setup FROM jobs
    UNION ALL SELECT 'employment_type', employment_type FROM jobs
)
GROUP BY attribute, value
