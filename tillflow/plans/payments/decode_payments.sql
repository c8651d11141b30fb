-- uses: payment_objects
WITH numbers AS (
    SELECT *,
        CASE WHEN json_type(sent, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (sent ->> 'amount')::DOUBLE END AS amount,
        CASE WHEN json_type(sent, '$.transactionTime') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (sent ->> 'transactionTime')::DOUBLE END AS millis
    FROM payment_objects
)
SELECT partition_no, offset_no,
    sent ->> 'transactionId' AS transaction_id,
    sent ->> 'userId' AS user_id,
    sent ->> 'merchantId' AS merchant_id,
    amount,
    CASE WHEN millis >= 0 AND millis < 1e13 THEN make_timestamptz(floor(millis)::BIGINT * 1000) END
        AS transaction_ts,
    sent ->> 'transactionType' AS transaction_type,
    sent ->> 'location' AS location,
    sent ->> 'paymentMethod' AS payment_method,
    sent ->> 'isInternational' AS is_international,
    sent ->> 'currency' AS currency
FROM numbers
