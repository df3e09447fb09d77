SELECT floor(pay / 20000)::BIGINT * 20000 AS band_start, band_start + 20000 AS band_end, count(*) AS postings
FROM $paid_jobs
GROUP BY ALL
