WITH accepted_times AS (
    SELECT text FROM $valid_times UNION ALL SELECT ''
), findings AS (
    SELECT dump_file, dump_pos, unnest([
        if(coalesce(job_url, '') = '', 'missing_url', NULL),
        if(regexp_full_match(coalesce(job_title, ''), '[\t-\r\x85\pZ]*'), 'missing_title', NULL),
        if(regexp_full_match(coalesce(company, ''), '[\t-\r\x85\pZ]*'), 'missing_company', NULL),
        if(posting_date NOT IN (FROM accepted_times), 'bad_posting_date', NULL),
        if(valid_through NOT IN (FROM accepted_times), 'bad_valid_through', NULL),
        if(scraped_at NOT IN (FROM accepted_times), 'bad_scraped_at', NULL),
        if(coalesce(salary_min, salary_max) IS NOT NULL AND currency IS NULL, 'unknown_currency', NULL),
        if(coalesce(salary_min, salary_max) IS NOT NULL AND salary_period <> '' AND period IS NULL, 'unknown_period',
            NULL),
        if(salary_min > salary_max, 'reversed_salary', NULL)
    ]) AS problem, job_url
    FROM raw_postings
    LEFT JOIN $latest_rates ON currency = salary_currency
    LEFT JOIN $pay_periods ON period = upper(salary_period)
)
SELECT * FROM findings WHERE problem IS NOT NULL
