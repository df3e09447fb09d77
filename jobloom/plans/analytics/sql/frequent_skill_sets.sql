WITH RECURSIVE tags AS (
    SELECT job_id, skill_name, salary_avg_usd_annual AS pay
    FROM jobs JOIN job_skills USING (job_id) JOIN skills USING (skill_id)
), held(job_id, pay, stack) AS (
    SELECT job_id, pay, [skill_name] FROM tags
    UNION ALL
    SELECT held.job_id, held.pay, list_append(stack, skill_name)
    FROM held JOIN tags ON tags.job_id = held.job_id AND skill_name > stack[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY stack, skill_name) >= (SELECT greatest(count(*), 300) FROM jobs)
)
SELECT array_to_string(stack, ' + ') AS skill_set, len(stack)::INT AS n_skills, count(*) AS postings,
    count(*) / (SELECT count(*) FROM jobs) AS support, avg(pay) AS avg_salary_usd
FROM held
WHERE len(stack) > 1
GROUP BY stack
