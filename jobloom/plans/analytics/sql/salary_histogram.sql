WITH amounts AS (
    SELECT round_even(pay, 0) AS amount, unnest([20, 30]) AS n_bins FROM $paid_jobs
), scales AS (
    SELECT n_bins, min(amount) AS low, if(max(amount) > min(amount), (max(amount) - min(amount)) / n_bins, 1) AS width
    FROM amounts
    GROUP BY n_bins
), binned AS (
    SELECT n_bins, least(floor((amount - low) / width), n_bins - 1) AS bin,
        amount FROM amounts JOIN scales USING (n_bins)
)
SELECT n_bins, bin::INT AS bin, low + bin * width AS lower_bound, count(amount) AS postings
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM scales) LEFT JOIN binned USING (n_bins, bin)
GROUP BY ALL
