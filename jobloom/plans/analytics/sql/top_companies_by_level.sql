SELECT experience_level,
    (row_number() OVER (PARTITION BY experience_level ORDER BY count(*) DESC, company_name))::INT AS rank,
    company_name, count(*) AS postings, company_postings
FROM (SELECT *, count(*) OVER (PARTITION BY company_id) AS company_postings FROM jobs JOIN companies USING (company_id))
WHERE experience_level IS NOT NULL
GROUP BY experience_level, company_name, company_postings
QUALIFY rank <= 15
