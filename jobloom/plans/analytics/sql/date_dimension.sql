WITH days AS (
    SELECT unnest(generate_series(date_trunc('month', min(posting_date)), last_day(max(posting_date)),
        INTERVAL 1 DAY))::DATE AS date
    FROM jobs
)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, 'Q' || quarter(date) AS quarter,
    month(date)::INT AS month_num, monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month,
    week(date)::INT AS week, dayname(date) AS day_of_week
FROM days
