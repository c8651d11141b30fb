-- uses: normalize_payments
SELECT merchant_id, sum(amount) AS total_amount, count(*) AS transaction_count
FROM normalize_payments GROUP BY ALL
