-- uses: payment_objects
WITH spelled AS (
    SELECT *,
        coalesce(sent ->> 'transactionTime', sent ->> 'transaction_time') AS time_text,
        CASE WHEN time_text SIMILAR TO '\d+(\.\d+)?([eE][+-]?\d+)?' THEN try_cast(time_text AS DOUBLE) END AS number,
        CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS epoch,
        lower(coalesce(
            sent ->> 'isInternational', sent ->> 'international',
            sent ->> 'IsInternational', sent ->> 'is_international_txn'
        )) AS flag
    FROM payment_objects WHERE sent IS NOT NULL
)
SELECT partition_no, offset_no, received_at,
    coalesce(sent ->> 'transactionId', sent ->> 'transaction_id') AS transaction_id,
    coalesce(sent ->> 'userId', sent ->> 'user_id') AS user_id,
    coalesce(sent ->> 'merchantId', sent ->> 'merchant_id') AS merchant_id,
    CASE WHEN json_type(sent, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR (sent ->> 'amount') SIMILAR TO '-?\d+(\.\d+)?' THEN (sent ->> 'amount')::DOUBLE END AS amount,
    make_timestamptz(CASE WHEN epoch < 1e11 THEN epoch * 1000000 WHEN epoch < 1e13 THEN epoch * 1000 END)
        AS transaction_ts,
    coalesce(sent ->> 'transactionType', sent ->> 'transaction_type') AS transaction_type,
    sent ->> 'location' AS location,
    coalesce(sent ->> 'paymentMethod', sent ->> 'payment_method') AS payment_method,
    CASE flag WHEN 'true' THEN true WHEN 'false' THEN false END AS is_international,
    sent ->> 'currency' AS currency
FROM spelled
