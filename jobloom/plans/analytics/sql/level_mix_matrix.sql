SELECT experience_level, count(*) AS total,
    count(*) FILTER (work_setup = 'Remote') AS remote,
    count(*) FILTER (work_setup = 'Hybrid') AS hybrid,
    count(*) FILTER (work_setup = 'On-site') AS on_site,
    count(*) FILTER (coalesce(work_setup, '') NOT IN ('Remote', 'Hybrid', 'On-site')) AS other_setup,
    count(*) FILTER (employment_type = 'FULL_TIME') AS full_time,
    count(*) FILTER (employment_type = 'PART_TIME') AS part_time,
    count(*) FILTER (employment_type = 'CONTRACTOR') AS contractor,
    count(*) FILTER (employment_type = 'TEMPORARY') AS temporary,
    count(*) FILTER (employment_type = 'INTERN') AS intern,
    count(*) FILTER (
        coalesce(employment_type, '') NOT IN ('FULL_TIME', 'PART_TIME', 'CONTRACTOR', 'TEMPORARY', 'INTERN')
    ) AS other_type
FROM jobs
GROUP BY experience_level
