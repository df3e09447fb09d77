SELECT (row_number() OVER (ORDER BY avg_salary_usd DESC, company))::INT AS rank, *
FROM (
    SELECT company_name AS company, round_even(avg(pay), 0) AS avg_salary_usd, count(*) AS n_postings
    FROM $paid_jobs JOIN companies USING (company_id)
    GROUP BY company_name
    HAVING count(*) >= 2
)
QUALIFY rank <= 15
