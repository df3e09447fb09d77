WITH clusters AS (
    SELECT cluster_id AS job_id, count(*) AS merged_postings,
        list_sort(list_distinct(flatten(list(skills)))) AS skills,
        list_sort(list_distinct(flatten(list(countries)))) AS countries
    FROM $repost_clusters JOIN $named_jobs USING (job_id)
    GROUP BY cluster_id
), judged AS (
    SELECT job_id, job_url, company_id, primary_country, salary_avg_usd_annual AS pay,
        coalesce(pay NOT BETWEEN 15000 AND 300000, false) AS pay_withheld
    FROM $named_jobs
)
SELECT job_id, job_url, merged_postings, employer_id AS company_id, employer_name AS company_name, primary_country,
    if(pay_withheld, NULL, pay) AS salary_avg_usd_annual, pay_withheld, skills, countries
FROM clusters JOIN judged USING (job_id) LEFT JOIN $employer_alias_groups USING (company_id)
