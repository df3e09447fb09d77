SELECT link, count(*) AS pages, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    link NOT IN (SELECT link FROM seen_urls) AS is_new
FROM $link_sightings
GROUP BY link
