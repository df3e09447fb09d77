-- Step: each job under each combination of filters that selects it; null is a filter that is not set.
SELECT job_id, levels.choice AS experience_level, setups.choice AS work_setup, places.choice AS country,
    company_id, salary_avg_usd_annual AS pay, job.work_setup = 'Remote' AS remote
FROM $named_jobs AS job,
    unnest(list_append(list_distinct([job.experience_level]), NULL)) AS levels(choice),
    unnest(list_append(list_distinct([job.work_setup]), NULL)) AS setups(choice),
    unnest(list_append(job.countries, NULL)) AS places(choice)
