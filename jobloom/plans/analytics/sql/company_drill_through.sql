SELECT job_id, job_title, salary_avg_usd_annual, countries, skills, posting_date, job_url
FROM $named_jobs
WHERE company_name = 'Brightquill Staffing'
