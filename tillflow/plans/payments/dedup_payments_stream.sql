-- uses: normalize_payments
SELECT partition_no, offset_no, transaction_id, user_id, merchant_id, amount, transaction_ts
FROM normalize_payments
WINDOW copies AS (PARTITION BY transaction_id ORDER BY received_at, partition_no, offset_no)
QUALIFY transaction_id IS NULL OR coalesce(lag(received_at) OVER copies < received_at - INTERVAL 24 HOURS, true)
