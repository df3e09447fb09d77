-- Step: the href of every anchor on each successful search page, outside comments, scripts and styles.
WITH pages AS (
    SELECT DISTINCT fetch_id, fetched_at,
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', ' ', 'g') AS markup
    FROM search_pages
    WHERE http_status = 200
), anchors AS (
    SELECT fetch_id, fetched_at,
        unnest(regexp_extract_all(markup, '(?is)<a(?:\s[^>]*?)??\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1))
            AS quoted
    FROM pages
)
SELECT fetch_id, fetched_at, replace(if(quoted[1] IN ('"', ''''), quoted[2:-2], quoted), '&amp;', '&') AS href
FROM anchors
