WITH ranked AS (
    SELECT country_name, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, country_name) AS place
    FROM job_locations JOIN locations USING (location_id)
    GROUP BY country_name
)
SELECT coalesce(sum(n), 0)::BIGINT AS mentions, count(*) AS countries,
    count(*) FILTER (n = 1) AS single_posting_countries,
    (SELECT count(*) FROM locations) AS countries_covered, min(country_name) FILTER (place = 1) AS top_country,
    sum(n) FILTER (place = 1) / sum(n) AS top_share, sum(n) FILTER (place <= 5) / sum(n) AS top5_share
FROM ranked
