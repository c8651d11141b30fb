-- uses: payment_objects
WITH fields AS (
    SELECT received_at, field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM payment_objects, json_each(sent) AS field
    UNION ALL
    SELECT received_at, NULL, 'invalid' FROM payment_objects WHERE sent IS NULL
)
SELECT field_name, json_type, count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
    coalesce(field_name IN (
        'transactionId', 'userId', 'merchantId', 'amount', 'transactionTime', 'transactionType', 'location',
        'paymentMethod', 'isInternational', 'currency'
    ), false) AS in_schema
FROM fields GROUP BY field_name, json_type
