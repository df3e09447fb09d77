SELECT job_url, name AS country, name IS NOT DISTINCT FROM primary_country AS is_primary
FROM (SELECT job_url, primary_country, unnest(countries) AS name FROM $tidied_records)
