SELECT job_id, nullif(job_url, '') AS job_url, nullif(job_title, '') AS job_title, company_id, primary_location_id,
    nullif(city, '') AS city, salary_min_usd_annual, salary_max_usd_annual, salary_avg_usd_annual,
    nullif(salary_currency, '') AS salary_currency, nullif(employment_type, '') AS employment_type,
    nullif(work_setup, '') AS work_setup, nullif(experience_level, '') AS experience_level, posting_date, valid_through,
    strftime(posting_date, '%Y%m%d')::INT AS date_key
FROM jobs
