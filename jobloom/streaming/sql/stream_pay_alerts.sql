SELECT dump_file, dump_pos, job_url,
    list_avg([round(bound * coalesce(per_year, 1) / units_per_usd, 2) FOR bound IN [salary_min, salary_max]])
        AS salary_avg_usd_annual,
    if(salary_avg_usd_annual < 15000, 'too_low', 'too_high') AS reason
FROM raw_postings
JOIN $latest_rates ON currency = salary_currency
LEFT JOIN $pay_periods ON period = upper(salary_period)
WHERE salary_avg_usd_annual NOT BETWEEN 15000 AND 300000
