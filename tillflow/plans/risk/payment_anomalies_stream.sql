-- uses: merchant_amounts
SELECT partition_no, offset_no, transaction_id, merchant_id, amount,
    count(*) OVER history AS history_count,
    (amount - avg(amount) OVER history) / stddev_samp(amount) OVER history AS z_score
FROM merchant_amounts
WINDOW history AS (
    PARTITION BY merchant_id ORDER BY received_at, partition_no, offset_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 30 AND min(amount) OVER history < max(amount) OVER history AND abs(z_score) > 3
