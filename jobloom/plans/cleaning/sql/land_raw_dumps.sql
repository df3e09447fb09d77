SELECT dump_file, row_number() OVER (PARTITION BY dump_file ORDER BY dump_pos) - 1 AS record_no,
    * EXCLUDE (dump_file, dump_pos)
FROM raw_postings
