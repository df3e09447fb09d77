-- Step: each posting link with each fetch that shows it.
SELECT DISTINCT split_part(href, '?', 1) AS link, fetch_id, fetched_at
FROM $page_anchors
WHERE regexp_full_match(split_part(href, '?', 1), '/companies/[^/]+/jobs/[^/]+')
