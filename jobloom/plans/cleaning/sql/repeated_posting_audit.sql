SELECT job_url, count(*) AS records, count(DISTINCT dump_file) AS files,
    min(dump_file) AS kept_file, first(dump_pos ORDER BY dump_file, dump_pos) AS kept_pos, max(dump_file) AS last_file,
    count(DISTINCT (
        job_title, company, company_url, city, country, salary, employment_type, work_setup, experience_level,
        required_skills, job_description, posting_date, valid_through
    )) AS versions,
    first(salary ORDER BY dump_file, dump_pos) IS DISTINCT FROM last(salary ORDER BY dump_file, dump_pos)
        AS salary_changed
FROM (SELECT *, struct_pack(salary_min, salary_max, salary_currency, salary_period) AS salary FROM raw_postings)
GROUP BY job_url
HAVING count(*) > 1
