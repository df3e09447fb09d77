-- The jobs after a load. New ids are free, so job_id is null for inserted jobs.
SELECT job_url, job_id, if(job_id IS NULL, 'inserted', 'updated') AS change, incoming.job_title_clean AS job_title,
    incoming.company_clean AS company_name, incoming.primary_country, cleaned.salary_avg_usd_annual,
    cleaned.posting_date, skills, countries
FROM $accepted_records AS incoming
JOIN $clean_postings AS cleaned USING (job_url)
LEFT JOIN jobs USING (job_url)
UNION ALL
SELECT job_url, job_id, 'kept', job_title, company_name, primary_country, salary_avg_usd_annual, posting_date, skills,
    countries
FROM $named_jobs ANTI JOIN $accepted_records USING (job_url)
