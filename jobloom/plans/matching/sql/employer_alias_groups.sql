WITH RECURSIVE links AS (
    SELECT DISTINCT a.company_id AS here, b.company_id AS there FROM $linked_jobs
), reached(company_id, here) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT company_id, there FROM reached JOIN links USING (here)
), members AS (
    SELECT company_id AS here, company_name, count(job_id) AS postings
    FROM companies LEFT JOIN jobs USING (company_id)
    GROUP BY ALL
)
SELECT company_id, min(here) AS employer_id, arg_min(company_name, here) AS employer_name, count(*) AS group_size,
    sum(postings)::BIGINT AS group_postings
FROM reached JOIN members USING (here)
GROUP BY company_id
