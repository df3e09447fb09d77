WITH postings AS (
    SELECT fetch_id, posting FROM $parsed_pages WHERE posting IS NOT NULL
), present AS (
    SELECT key AS field, CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type, count(*) AS postings
    FROM (SELECT key, arg_max(type, id) AS type FROM postings, json_each(posting) GROUP BY fetch_id, key)
    GROUP BY ALL
), counts AS (
    SELECT * FROM present
    UNION ALL
    SELECT field, 'absent', (SELECT count(*) FROM postings) - sum(postings) FROM present GROUP BY field
)
SELECT field, json_type, postings::BIGINT AS postings, postings / (SELECT count(*) FROM postings) AS share
FROM counts
WHERE postings > 0
