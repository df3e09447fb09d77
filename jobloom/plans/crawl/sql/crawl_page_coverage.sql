WITH first_pages AS (
    SELECT crawl_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM search_pages
    WHERE page_no = 1 AND http_status = 200
    GROUP BY crawl_id
), reported AS (
    SELECT crawl_id, coalesce(max(try_cast(regexp_extract(href, '[?&]page=(\d+)', 1) AS BIGINT)), 1) AS reported_pages
    FROM first_pages LEFT JOIN $page_anchors USING (fetch_id)
    GROUP BY crawl_id
), counted AS (
    SELECT crawl_id, reported_pages, least(reported_pages, 30)::INT AS planned_pages,
        count(DISTINCT page_no) FILTER (http_status = 200 AND page_no BETWEEN 1 AND least(reported_pages, 30))::INT
            AS fetched_pages
    FROM reported JOIN search_pages USING (crawl_id)
    GROUP BY crawl_id, reported_pages
)
SELECT crawl_id, reported_pages, planned_pages, fetched_pages, planned_pages - fetched_pages AS missing_pages
FROM (SELECT DISTINCT crawl_id FROM search_pages) LEFT JOIN counted USING (crawl_id)
