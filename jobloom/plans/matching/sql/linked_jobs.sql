-- Step: every two jobs with the same offer whose companies are the same or have near names, in both directions.
-- DuckDB counts edits in bytes, so each pair's characters are first respelled with one byte each.
WITH offers AS (
    SELECT job_id, company_id, company_name, regexp_replace(lower(company_name), '[^\pL\pN]', '', 'g') AS stem,
        (lower(job_title), primary_location_id, salary_currency, salary_min, salary_max) AS offer
    FROM jobs JOIN companies USING (company_id)
    WHERE primary_location_id IS NOT NULL AND coalesce(salary_min, salary_max) IS NOT NULL
), pairs AS (
    SELECT a, b, list_distinct(regexp_extract_all(a.stem || b.stem, '.')) AS alphabet
    FROM offers AS a JOIN offers AS b ON a.offer IS NOT DISTINCT FROM b.offer AND a.job_id <> b.job_id
), measured AS (
    SELECT a, b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN regexp_extract_all(a.stem, '.')], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN regexp_extract_all(b.stem, '.')], '')
    )::INT AS distance
    FROM pairs
)
SELECT * FROM measured
WHERE a.company_id = b.company_id
    OR a.stem <> '' AND b.stem <> '' AND (distance <= 2 OR starts_with(a.stem, b.stem) OR starts_with(b.stem, a.stem))
