WITH customary AS (
    SELECT primary_location_id, salary_currency AS currency,
        count(*) / sum(count(*)) OVER (PARTITION BY primary_location_id) AS share_in_country
    FROM $paid_jobs
    WHERE pay BETWEEN 15000 AND 300000
    GROUP BY primary_location_id, salary_currency
    QUALIFY share_in_country >= 0.2
)
SELECT job_id, salary_currency, salary_avg_usd_annual, currency AS suggested_currency,
    round(list_avg([salary_min, salary_max]) * coalesce(per_year, 1) / units_per_usd, 2) AS suggested_pay,
    share_in_country
FROM $paid_jobs
JOIN customary USING (primary_location_id)
JOIN $latest_rates USING (currency)
LEFT JOIN $pay_periods ON period = upper(salary_period)
WHERE pay NOT BETWEEN 15000 AND 300000 AND currency <> salary_currency AND suggested_pay BETWEEN 15000 AND 300000
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY share_in_country DESC, currency) = 1
