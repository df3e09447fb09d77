WITH baseline AS (
    SELECT salary_avg_usd_annual AS pay, skills AS stack
    FROM $named_jobs
    WHERE pay IS NOT NULL AND list_contains(stack, 'SQL') AND list_has_any(stack, ['Tableau', 'Power BI', 'Excel'])
)
SELECT skill_name AS skill,
    count(*) FILTER (list_contains(stack, skill_name)) AS n_with,
    avg(pay) FILTER (list_contains(stack, skill_name)) AS avg_with,
    count(*) FILTER (NOT list_contains(stack, skill_name)) AS n_without,
    avg(pay) FILTER (NOT list_contains(stack, skill_name)) AS avg_without,
    avg_with / nullif(avg_without, 0) AS pay_ratio
FROM baseline JOIN skills ON skill_name NOT IN ('SQL', 'Tableau', 'Power BI', 'Excel')
GROUP BY skill_name
HAVING n_with >= 3
