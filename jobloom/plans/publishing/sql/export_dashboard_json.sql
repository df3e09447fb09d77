SELECT 'summary' AS document, 1 AS entries
UNION ALL SELECT 'skills', count(*) FROM $skill_demand
UNION ALL SELECT 'companies', count(*) FROM $top_companies_with_pay
UNION ALL SELECT 'countries', count(*) FROM $country_demand
UNION ALL SELECT 'distributions', count(value) FROM $category_distributions
UNION ALL SELECT 'salary_by_experience', count(*) FROM $level_pay_ladder
UNION ALL SELECT 'monthly_trend', count(*) FROM $monthly_trend
UNION ALL SELECT 'skill_pairs', count(*) FROM $top_skill_pairs
UNION ALL SELECT 'salary_distribution', count(salary_avg_usd_annual) FROM jobs
UNION ALL SELECT 'jobs', count(*) FROM jobs
