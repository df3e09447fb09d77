WITH counts AS (
    SELECT 'companies' AS section, company_name AS label, count(*) AS postings
    FROM jobs JOIN companies USING (company_id) GROUP BY ALL
    UNION ALL SELECT 'titles', job_title, count(*) FROM jobs GROUP BY ALL
    UNION ALL SELECT 'setups', work_setup, count(*) FROM jobs WHERE work_setup IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'skills', skill_name, postings FROM $skill_demand
    UNION ALL SELECT 'countries', country_name, postings FROM $country_demand
    UNION ALL SELECT 'skill_pairs', skill_a || ' + ' || skill_b, co_occurrences FROM $skill_cooccurrence
), levels(rank, label) AS (
    VALUES (1, 'Entry Level'), (2, 'Mid Level'), (3, 'Senior Level'), (4, 'Lead/Principal'), (5, 'Not Specified')
)
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY postings DESC, label))::INT AS rank, label, postings
FROM counts
QUALIFY rank <= 15 OR section IN ('setups', 'skills')
UNION ALL
SELECT 'months', (row_number() OVER (ORDER BY posting_month))::INT, posting_month, postings FROM $monthly_trend
UNION ALL
SELECT 'levels', rank, label, (SELECT nullif(count(*), 0) FROM jobs WHERE experience_level = label) FROM levels
