WITH links AS (
    SELECT link FROM $link_sightings EXCEPT SELECT link FROM seen_urls
), deciding AS (
    SELECT url, coalesce(
        first({outcome: outcome, id: fetch_id} ORDER BY fetched_at, fetch_id)
            FILTER (outcome IN ('scraped', 'no_posting')),
        last({outcome: outcome, id: fetch_id} ORDER BY fetched_at, fetch_id)
    ) AS verdict
    FROM $parsed_pages
    GROUP BY url
)
SELECT link, coalesce(verdict.outcome, 'not_fetched') AS outcome, verdict.id AS fetch_id,
    outcome = 'scraped' AS in_dump, outcome IN ('scraped', 'no_posting') AS in_ledger
FROM links LEFT JOIN deciding ON url = 'https://board.example' || link
