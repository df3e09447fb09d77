WITH foreign_jobs AS (
    SELECT jobs.*, list_avg([salary_min, salary_max]) * coalesce(per_year, 1) AS amount,
        (SELECT max(rate_date) FROM fx_rates
         WHERE currency = salary_currency AND units_per_usd > 0 AND rate_date <= posting_date) AS quoted_on
    FROM jobs LEFT JOIN $pay_periods ON period = upper(salary_period)
    WHERE salary_currency <> 'USD' AND coalesce(salary_min, salary_max) IS NOT NULL
)
SELECT job_id, salary_currency, amount / latest.units_per_usd AS usd_latest,
    amount / dated.units_per_usd AS usd_at_posting, quoted_on AS rate_date,
    usd_latest / nullif(salary_avg_usd_annual, 0) AS drift
FROM foreign_jobs
LEFT JOIN $latest_rates AS latest ON latest.currency = salary_currency
LEFT JOIN fx_rates AS dated ON dated.currency = salary_currency AND dated.rate_date = quoted_on
