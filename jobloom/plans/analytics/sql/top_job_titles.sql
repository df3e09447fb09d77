SELECT job_title, count(*) AS postings, (row_number() OVER (ORDER BY count(*) DESC, job_title))::INT AS rank
FROM jobs
GROUP BY job_title
QUALIFY rank <= 15
