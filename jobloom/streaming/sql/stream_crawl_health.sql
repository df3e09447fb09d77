SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
    count(posting) AS with_posting, count(*) FILTER (outcome = 'no_posting') AS without_posting,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 404)) AS other_failures
FROM $parsed_pages
GROUP BY ALL
