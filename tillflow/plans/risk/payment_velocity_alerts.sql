-- uses: first_attempts
SELECT transaction_id, user_id, transaction_ts,
    count(*) OVER recent AS recent_count, sum(coalesce(amount, 0)) OVER recent AS recent_amount
FROM first_attempts
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND transaction_ts IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY transaction_ts RANGE INTERVAL 60 SECONDS PRECEDING)
QUALIFY recent_count >= 5
