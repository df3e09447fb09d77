-- The dimension rows after a load. New ids are free, so id is null for created rows.
WITH known AS (
    SELECT 'company' AS dimension, company_name AS name, company_id AS id, company_url FROM companies
    UNION ALL SELECT 'skill', skill_name, skill_id, NULL FROM skills
    UNION ALL SELECT 'location', country_name, location_id, NULL FROM locations
), accepted AS (
    FROM $accepted_records
), incoming AS (
    SELECT 'company' AS dimension, company_clean AS name,
        nullif(first(company_url ORDER BY dump_file, dump_pos), '') AS company_url
    FROM accepted GROUP BY company_clean
    UNION SELECT 'skill', unnest(skills), NULL FROM accepted
    UNION SELECT 'location', unnest(countries), NULL FROM accepted
)
SELECT *, false AS created FROM known
UNION ALL
SELECT dimension, name, NULL, company_url, true FROM incoming ANTI JOIN known USING (dimension, name)
