CREATE OR REPLACE TEMPORARY VIEW v_jobs_enriched AS
FROM jobs
|> LEFT JOIN companies USING (company_id)
|> LEFT JOIN locations ON location_id = primary_location_id
|> EXTEND country_name AS primary_country, substring(CAST(posting_date AS STRING), 1, 7) AS posting_month
|> SELECT job_id, job_title, company_name, primary_country, city, experience_level, work_setup, employment_type,
    salary_min_usd_annual, salary_max_usd_annual, salary_avg_usd_annual, salary_currency,
    posting_date, valid_through, posting_month, job_url;

CREATE OR REPLACE TEMPORARY VIEW v_skill_demand AS
FROM job_skills
|> AGGREGATE count(*) AS postings GROUP BY skill_id
|> JOIN skills USING (skill_id)
|> SELECT skill_name, postings, round(try_divide(postings * 100, (SELECT count(*) FROM jobs)), 1) AS pct_of_postings;

CREATE OR REPLACE TEMPORARY VIEW v_top_companies AS
FROM jobs
|> AGGREGATE count(*) AS postings GROUP BY company_id
|> JOIN companies USING (company_id)
|> SELECT company_name, postings;

CREATE OR REPLACE TEMPORARY VIEW v_country_demand AS
FROM job_locations
|> AGGREGATE count(*) AS postings GROUP BY location_id
|> JOIN locations USING (location_id)
|> SELECT country_name, postings;

CREATE OR REPLACE TEMPORARY VIEW v_salary_by_skill AS
FROM jobs
|> SELECT job_id, salary_avg_usd_annual AS pay
|> WHERE pay IS NOT NULL
|> JOIN job_skills USING (job_id)
|> AGGREGATE avg(pay) AS mean, min(pay) AS lowest, max(pay) AS highest, count(*) AS paid GROUP BY skill_id
|> WHERE paid >= 3
|> JOIN skills USING (skill_id)
|> SELECT skill_name, round(mean) AS avg_salary_usd, round(lowest) AS min_salary_usd,
    round(highest) AS max_salary_usd, paid AS n_salaried_postings;

CREATE OR REPLACE TEMPORARY VIEW v_salary_by_experience AS
FROM jobs
|> EXTEND salary_avg_usd_annual AS pay
|> AGGREGATE round(avg(pay)) AS avg_salary_usd, count(pay) AS n_salaried_postings, count(*) AS n_total_postings
    GROUP BY experience_level;

CREATE OR REPLACE TEMPORARY VIEW v_experience_distribution AS
FROM jobs |> AGGREGATE count(*) AS postings GROUP BY experience_level;

CREATE OR REPLACE TEMPORARY VIEW v_work_setup_distribution AS
FROM jobs |> AGGREGATE count(*) AS postings GROUP BY work_setup;

CREATE OR REPLACE TEMPORARY VIEW v_employment_type_distribution AS
FROM jobs |> AGGREGATE count(*) AS postings GROUP BY employment_type;

CREATE OR REPLACE TEMPORARY VIEW v_monthly_trend AS
FROM jobs
|> WHERE posting_date IS NOT NULL
|> AGGREGATE count(*) AS postings GROUP BY substring(CAST(posting_date AS STRING), 1, 7) AS posting_month;

CREATE OR REPLACE TEMPORARY VIEW v_skill_cooccurrence AS
FROM job_skills
|> JOIN skills USING (skill_id)
|> AGGREGATE sort_array(collect_set(skill_name)) AS names GROUP BY job_id
|> SELECT names, posexplode(names) AS (place, skill_a)
|> SELECT skill_a, explode(slice(names, place + 2, size(names))) AS skill_b
|> AGGREGATE count(*) AS co_occurrences GROUP BY skill_a, skill_b;
