SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, coalesce(pairs.co_occurrences, 0) AS co_occurrences,
    coalesce(pairs.co_occurrences, 0) / (SELECT nullif(count(*), 0) FROM job_skills WHERE skill_id = a.skill_id)
        AS share_of_a
FROM skills AS a
JOIN skills AS b ON a.skill_id <> b.skill_id
LEFT JOIN $skill_cooccurrence AS pairs
    ON pairs.skill_a = least(a.skill_name, b.skill_name) AND pairs.skill_b = greatest(a.skill_name, b.skill_name)
