-- Step: each fetch of a posting page with its posting object and outcome.
WITH elements AS (
    SELECT DISTINCT fetch_id, url, fetched_at, http_status,
        regexp_extract_all(coalesce(html, ''), '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>') AS found
    FROM detail_pages
), blocks AS (
    SELECT * EXCLUDE (found), if(http_status = 200, [
        regexp_extract(script, '(?is)^[^>]*>(.*)</script', 1)
        FOR script IN found
        IF regexp_matches(script, '^<(?i:script)[^>]*\s(?i:type)\s*=\s*["'']?application/ld\+json["''\s>]')
    ], NULL) AS texts
    FROM elements
), placed AS (
    SELECT *, list_position([if(json_valid(text), text, 'null') ->> '$."@type"' FOR text IN texts], 'JobPosting')
        AS place
    FROM blocks
), postings AS (
    SELECT * EXCLUDE (texts, place), len(texts)::INT AS blocks, place::INT AS posting_block,
        texts[place]::JSON AS posting
    FROM placed
)
SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
    WHEN posting IS NULL THEN 'no_posting'
    WHEN json_type(posting, '$.description') NOT IN ('NULL', 'VARCHAR') THEN 'parse_failed'
    WHEN json_type(posting, '$.jobLocationType') NOT IN ('NULL', 'VARCHAR') THEN 'parse_failed'
    ELSE 'scraped'
END AS outcome
FROM postings
