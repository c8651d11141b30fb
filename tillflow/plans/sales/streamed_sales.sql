-- The accepted sales with their UTC day, and whether each is the last to arrive under its id.
-- uses: decode_sales
SELECT *,
    (transaction_date AT TIME ZONE 'UTC')::DATE AS sales_date,
    row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, partition_no DESC, offset_no DESC
    ) = 1 AS is_last
FROM decode_sales
