WITH posted AS (
    SELECT salary_currency AS currency, 1 AS postings FROM $first_records WHERE salary_currency <> ''
    UNION ALL
    SELECT 'USD', 0
)
SELECT currency, sum(postings)::BIGINT AS postings, units_per_usd, rate_date
FROM posted LEFT JOIN $latest_rates USING (currency)
GROUP BY ALL
