-- The first payment to arrive under each id, and every payment without one.
-- uses: normalize_payments
SELECT * FROM normalize_payments
QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, partition_no, offset_no) = 1
