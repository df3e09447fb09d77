WITH fetched AS (
    SELECT url, coalesce(
        first(outcome ORDER BY fetched_at, fetch_id) FILTER (outcome IN ('scraped', 'no_posting')),
        last(outcome ORDER BY fetched_at, fetch_id)
    ) AS stage
    FROM $parsed_pages
    GROUP BY url
), urls AS (
    SELECT job_url AS url, 'stored' AS stage, 1 AS step FROM jobs
    UNION ALL SELECT job_url, 'dumped', 2 FROM raw_postings
    UNION ALL SELECT url, stage, 3 FROM fetched
), links AS (
    SELECT link, bool_or(step = 4) AS in_ledger, arg_min(stage, step) AS stage
    FROM (
        SELECT url[22:] AS link, stage, step FROM urls WHERE starts_with(url, 'https://board.example/')
        UNION ALL SELECT link, 'ledger_only', 4 FROM seen_urls
    )
    GROUP BY link
)
SELECT *, CASE
    WHEN NOT in_ledger AND stage IN ('stored', 'dumped', 'no_posting') THEN 'add'
    WHEN in_ledger AND stage = 'scraped' THEN 'reopen'
    ELSE 'none'
END AS action
FROM links
