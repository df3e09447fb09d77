WITH accepted AS (
    FROM $accepted_records
), reloaded AS (
    FROM $named_jobs SEMI JOIN accepted USING (job_url)
), links AS (
    SELECT job_url, 'skill' AS bridge, unnest(skills) AS name, 'added' AS side FROM accepted
    UNION ALL SELECT job_url, 'location', unnest(countries), 'added' FROM accepted
    UNION ALL SELECT job_url, 'skill', unnest(skills), 'removed' FROM reloaded
    UNION ALL SELECT job_url, 'location', unnest(countries), 'removed' FROM reloaded
)
SELECT job_url, bridge, name, if(count(*) = 2, 'unchanged', min(side)) AS change
FROM links
GROUP BY job_url, bridge, name
