-- Step: the jobs that disclose pay.
SELECT *, salary_avg_usd_annual AS pay FROM jobs WHERE salary_avg_usd_annual IS NOT NULL
