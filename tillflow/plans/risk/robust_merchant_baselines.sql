-- uses: merchant_amounts
WITH RECURSIVE clipped AS (
    SELECT merchant_id, count(*) AS payments, 0 AS rounds, list(amount) AS amounts
    FROM merchant_amounts GROUP BY merchant_id
    UNION ALL
    SELECT merchant_id, payments, rounds + 1, kept
    FROM (
        SELECT *, [x FOR x IN amounts IF abs(x - mean) <= 3 * deviation] AS kept
        FROM (SELECT *, list_avg(amounts) AS mean, list_stddev_samp(amounts) AS deviation FROM clipped)
    )
    WHERE deviation > 0 AND len(kept) < len(amounts)
)
SELECT merchant_id, payments, payments - len(amounts) AS removed, rounds,
    list_avg(amounts) AS mean_amount, list_stddev_samp(amounts) AS stddev_amount
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY merchant_id)
