SELECT job_url, job_title_clean, company_clean, primary_country, country,
    if(country <> '', len(pieces), 0)::INT AS country_count,
    salary_min, salary_max, salary_currency, salary_period,
    round(salary_min * coalesce(per_year, 1) / units_per_usd, 2) AS salary_min_usd_annual,
    round(salary_max * coalesce(per_year, 1) / units_per_usd, 2) AS salary_max_usd_annual,
    list_avg([salary_min_usd_annual, salary_max_usd_annual]) AS salary_avg_usd_annual,
    employment_type, work_setup, experience_level,
    coalesce(array_to_string(required_skills, '; '), '') AS skills_list,
    coalesce(list_count(required_skills), 0)::INT AS skill_count,
    coalesce(job_description, '') AS job_description,
    posted.day AS posting_date, ends.day AS valid_through, scraped.instant AS scraped_at, company_url, city
FROM $tidied_records AS kept
LEFT JOIN $latest_rates ON currency = salary_currency
LEFT JOIN $pay_periods ON period = upper(salary_period)
LEFT JOIN $valid_times AS posted ON posted.text = kept.posting_date
LEFT JOIN $valid_times AS ends ON ends.text = kept.valid_through
LEFT JOIN $valid_times AS scraped ON scraped.text = kept.scraped_at
