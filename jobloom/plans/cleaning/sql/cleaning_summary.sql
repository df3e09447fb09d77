SELECT (SELECT count(*) FROM raw_postings) AS raw_records,
    (SELECT count(DISTINCT dump_file) FROM raw_postings) AS dump_files,
    count(*) AS kept_records,
    count(salary_min) FILTER (currency IS NOT NULL) AS usable_salary,
    count(*) FILTER (country LIKE '%;%') AS multi_country,
    coalesce(sum(len(countries)), 0)::BIGINT AS country_rows,
    coalesce(sum(len(skills)), 0)::BIGINT AS skill_rows
FROM $tidied_records LEFT JOIN $latest_rates ON currency = salary_currency
