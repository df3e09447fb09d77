WITH ranked AS (
    SELECT count(*) AS n, row_number() OVER (ORDER BY count(*) DESC) AS place
    FROM jobs JOIN companies USING (company_id)
    GROUP BY company_id
), totals AS (
    SELECT (SELECT count(*) FROM jobs) AS total_postings, count(*) AS employers,
        count(*) FILTER (n = 1) AS single_posting_employers,
        coalesce(sum(n) FILTER (place <= 10), 0)::BIGINT AS top10_postings
    FROM ranked
)
SELECT total_postings, employers, single_posting_employers,
    total_postings / nullif(employers, 0) AS postings_per_employer,
    top10_postings, top10_postings / nullif(total_postings, 0) AS top10_share
FROM totals
