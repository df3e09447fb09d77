-- Step: each valid ISO 8601 text of the raw records, with the date as written and the instant.
WITH texts AS (
    SELECT DISTINCT unnest([posting_date, valid_through, scraped_at]) AS text FROM raw_postings
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z',
        ['written', 'clock', 'seconds', 'shift']
    ))
    FROM texts
)
SELECT text, try_cast(written AS DATE) AS day,
    try_cast(concat(
        written, ' ', if(clock = '', '00:00', clock), if(seconds = '', ':00', seconds), if(shift = '', 'Z', shift)
    ) AS TIMESTAMPTZ) AS instant
FROM parts
WHERE try_cast(written AS DATE) >= DATE '0001-01-01'
