WITH view_rows AS (
    SELECT 'v_jobs_enriched' AS view_name, 1 AS n FROM jobs
    UNION ALL SELECT 'v_skill_demand', postings FROM $skill_demand
    UNION ALL SELECT 'v_top_companies', count(*) FROM jobs JOIN companies USING (company_id) GROUP BY company_id
    UNION ALL SELECT 'v_country_demand', postings FROM $country_demand
    UNION ALL SELECT 'v_salary_by_skill', n_salaried_postings FROM $salary_by_skill
    UNION ALL SELECT 'v_salary_by_experience', n_total_postings FROM $salary_by_experience
    UNION ALL SELECT 'v_experience_distribution', count(*) FROM jobs GROUP BY experience_level
    UNION ALL SELECT 'v_work_setup_distribution', count(*) FROM jobs GROUP BY work_setup
    UNION ALL SELECT 'v_employment_type_distribution', count(*) FROM jobs GROUP BY employment_type
    UNION ALL SELECT 'v_monthly_trend', postings FROM $monthly_trend
    UNION ALL SELECT 'v_skill_cooccurrence', co_occurrences FROM $skill_cooccurrence
), view_names AS (
    SELECT unnest([
        'v_jobs_enriched', 'v_skill_demand', 'v_top_companies', 'v_country_demand', 'v_salary_by_skill',
        'v_salary_by_experience', 'v_experience_distribution', 'v_work_setup_distribution',
        'v_employment_type_distribution', 'v_monthly_trend', 'v_skill_cooccurrence'
    ]) AS view_name
)
SELECT view_name, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS total
FROM view_names LEFT JOIN view_rows USING (view_name)
GROUP BY view_name
