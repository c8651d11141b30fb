-- uses: merchant_amounts
SELECT partition_no, offset_no, transaction_id, merchant_id, amount,
    avg(amount) OVER merchant AS merchant_mean,
    (amount - merchant_mean) / nullif(stddev_samp(amount) OVER merchant, 0) AS z_score
FROM merchant_amounts
WINDOW merchant AS (PARTITION BY merchant_id)
QUALIFY abs(z_score) > 3
