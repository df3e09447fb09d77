WITH tags AS (
    SELECT job_id, skill_name FROM job_skills JOIN skills USING (skill_id)
)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS co_occurrences
FROM tags AS a JOIN tags AS b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY ALL
