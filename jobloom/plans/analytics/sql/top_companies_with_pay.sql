WITH largest AS (
    SELECT company_name AS company, (row_number() OVER (ORDER BY count(*) DESC, company_name))::INT AS volume_rank,
        count(*) AS postings, round_even(avg(salary_avg_usd_annual), 0) AS avg_salary,
        nullif(count(salary_avg_usd_annual), 0) AS n_salaried
    FROM jobs JOIN companies USING (company_id)
    GROUP BY company_name
    QUALIFY volume_rank <= 30
), payers AS (
    SELECT company, (row_number() OVER (ORDER BY avg_salary DESC, volume_rank))::INT AS pay_rank
    FROM largest
    WHERE n_salaried >= 2
    QUALIFY pay_rank <= 15
)
SELECT * FROM largest LEFT JOIN payers USING (company)
