WITH stems AS (
    SELECT company_id, regexp_replace(lower(company_name), '[^\pL\pN]', '', 'g') AS stem FROM companies
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS size
    FROM (SELECT DISTINCT company_id, substr(stem, unnest(range(1, length(stem) - 1)), 3) AS trigram FROM stems)
)
SELECT a.company_id AS company_id_a, b.company_id AS company_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams AS a JOIN trigrams AS b ON a.trigram = b.trigram AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.size, b.size
HAVING similarity >= 0.7
