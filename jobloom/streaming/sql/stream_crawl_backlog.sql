WITH seen AS (
    SELECT link, first_seen_at FROM $discover_posting_links WHERE is_new
), fetched AS (
    SELECT url, min(fetched_at) AS first_fetched_at FROM detail_pages WHERE http_status = 200 GROUP BY url
)
SELECT link, first_seen_at, first_fetched_at,
    floor((epoch_us(first_fetched_at) - epoch_us(first_seen_at)) / 1000000)::BIGINT AS lag_seconds,
    url IS NULL AS pending
FROM seen LEFT JOIN fetched ON url = 'https://board.example' || link
