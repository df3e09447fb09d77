-- Step: pay periods in a working year.
SELECT * FROM (VALUES ('YEAR', 1), ('MONTH', 12), ('WEEK', 52), ('DAY', 260), ('HOUR', 2080))
    AS periods(period, per_year)
