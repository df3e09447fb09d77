-- Step: the first record of each URL.
SELECT *, count(*) OVER (PARTITION BY job_url) AS records
FROM raw_postings
QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY dump_file, dump_pos) = 1
