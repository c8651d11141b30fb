-- Every sale message with its decoded fields and, if it is rejected, the reason.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS sent
    FROM sale_messages
), timed AS (
    SELECT *,
        sent ->> 'transactionDate' AS time_text,
        time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(\.\d{6}|:\d{6}\+0000)' AS minute_missing,
        CASE
            WHEN minute_missing THEN time_text[1:13] || ':00:' || time_text[15:16] || '.' || time_text[18:23] || 'Z'
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
                THEN time_text
        END AS iso_time
    FROM objects
)
SELECT partition_no, offset_no, received_at, msg_key, payload,
    sent ->> 'transactionId' AS transaction_id,
    sent ->> 'productId' AS product_id,
    sent ->> 'productName' AS product_name,
    sent ->> 'productCategory' AS product_category,
    coalesce(try_cast(sent ->> 'productPrice' AS DOUBLE), 0) AS product_price,
    coalesce(try_cast(sent ->> 'productQuantity' AS INTEGER), 0) AS product_quantity,
    sent ->> 'productBrand' AS product_brand,
    coalesce(try_cast(sent ->> 'totalAmount' AS DOUBLE), 0) AS total_amount,
    sent ->> 'currency' AS currency,
    sent ->> 'customerId' AS customer_id,
    try_cast(iso_time AS TIMESTAMPTZ) AS transaction_date,
    sent ->> 'paymentMethod' AS payment_method,
    minute_missing,
    ['transactionId', 'productId', 'productName', 'productCategory', 'productBrand', 'currency', 'customerId',
        'transactionDate', 'paymentMethod'] AS text_fields,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN sent IS NULL THEN 'not_object'
        WHEN NOT list_has_all(text_fields || ['productPrice', 'productQuantity', 'totalAmount'], json_keys(sent))
            THEN 'unknown_field'
        WHEN list_bool_or([json_type(sent, '$.' || name) NOT IN ('VARCHAR', 'NULL') FOR name IN text_fields])
            OR json_type(sent, '$.productPrice') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            OR json_type(sent, '$.totalAmount') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            OR json_type(sent, '$.productQuantity') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            OR try_cast(sent ->> 'productQuantity' AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
            THEN 'wrong_type'
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN transaction_date IS NULL THEN 'bad_time'
    END AS reason
FROM timed
