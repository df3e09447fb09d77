SELECT job_id, job_title, company_name, country_name AS primary_country, city, employment_type, work_setup,
    experience_level, salary_min_usd_annual, salary_max_usd_annual, salary_avg_usd_annual, salary_currency,
    posting_date, valid_through, strftime(posting_date, '%Y-%m') AS posting_month, job_url
FROM jobs
LEFT JOIN companies USING (company_id)
LEFT JOIN locations ON location_id = primary_location_id
