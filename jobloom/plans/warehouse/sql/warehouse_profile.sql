WITH counts AS (
    UNPIVOT (
        SELECT 'jobs' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM jobs
        UNION ALL BY NAME SELECT 'companies' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM companies
        UNION ALL BY NAME SELECT 'skills' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM skills
        UNION ALL BY NAME SELECT 'locations' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM locations
        UNION ALL BY NAME SELECT 'job_skills' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM job_skills
        UNION ALL BY NAME SELECT 'job_locations' AS table_name, count(*) AS table_rows,
            count(COLUMNS(*)) FROM job_locations
    ) ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name, table_rows, (count(*) OVER (PARTITION BY table_name))::INT AS table_columns, filled,
    filled / nullif(table_rows, 0) AS coverage
FROM counts
