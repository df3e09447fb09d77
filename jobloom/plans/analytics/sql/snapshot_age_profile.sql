WITH aged AS (
    SELECT make_timestamp(epoch_us(scraped_at))::DATE AS snapshot_date,
        floor((snapshot_date - posting_date) / 7)::INT AS age_weeks
    FROM jobs
    WHERE scraped_at IS NOT NULL
)
SELECT snapshot_date, age_weeks, count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share_of_snapshot,
    (SELECT count(DISTINCT snapshot_date) FROM aged) AS snapshot_days
FROM aged
GROUP BY snapshot_date, age_weeks
