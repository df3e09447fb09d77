SELECT skill_name, count(*) AS postings,
    round(1000 * count(*) / (SELECT nullif(count(*), 0) FROM jobs)) / 10 AS pct_of_postings
FROM job_skills JOIN skills USING (skill_id)
GROUP BY skill_name
