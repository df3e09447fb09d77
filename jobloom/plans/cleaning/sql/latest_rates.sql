-- Step: each currency's latest positive rate, and 1 for the dollar.
SELECT currency, arg_max(units_per_usd, rate_date) AS units_per_usd, max(rate_date) AS rate_date
FROM fx_rates
WHERE units_per_usd > 0 AND currency <> 'USD'
GROUP BY currency
UNION ALL
SELECT 'USD', 1, NULL
