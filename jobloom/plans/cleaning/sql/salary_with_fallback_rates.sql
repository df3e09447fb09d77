WITH rates(currency, units_per_usd) AS (
    VALUES ('USD', 1), ('EUR', 0.88), ('GBP', 0.75), ('CAD', 1.42), ('ZAR', 16.2), ('PLN', 3.76), ('PHP', 61.5),
        ('MXN', 17.5)
)
SELECT job_url, salary_currency,
    salary_min * coalesce(per_year, 1) AS salary_min_annual_local,
    salary_max * coalesce(per_year, 1) AS salary_max_annual_local,
    round(salary_min_annual_local / units_per_usd, 2) AS salary_min_usd_annual,
    round(salary_max_annual_local / units_per_usd, 2) AS salary_max_usd_annual,
    list_avg([salary_min_usd_annual, salary_max_usd_annual]) AS salary_avg_usd_annual
FROM $first_records
LEFT JOIN rates ON currency = salary_currency
LEFT JOIN $pay_periods ON period = upper(salary_period)
WHERE coalesce(salary_min, salary_max) IS NOT NULL
