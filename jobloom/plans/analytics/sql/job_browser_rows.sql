SELECT job_url, job_title, company_name, primary_country, employment_type, work_setup, experience_level,
    round(salary_min_usd_annual::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS salary_min_usd_annual,
    round(salary_max_usd_annual::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS salary_max_usd_annual,
    round(salary_avg_usd_annual::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS salary_avg_usd_annual,
    posting_date, skills AS skills_list, skills[1:3] AS first_skills
FROM $named_jobs
