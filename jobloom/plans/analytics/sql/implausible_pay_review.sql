SELECT job_id, job_url, job_title, company_name, salary_min, salary_max, salary_currency, salary_period,
    salary_avg_usd_annual, if(pay < 15000, 'too_low', 'too_high') AS reason
FROM $paid_jobs LEFT JOIN companies USING (company_id)
WHERE pay NOT BETWEEN 15000 AND 300000
