-- Every sale message, with the senders' usual slips mended in those that hold one JSON object.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS value FROM sale_messages
), objects AS (
    SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value
        WHEN json_array_length(value) = 1 AND json_type(value, '$[0]') = 'OBJECT' THEN value -> '$[0]' END AS sent
    FROM valid
)
SELECT partition_no, offset_no, received_at, msg_key,
    CASE WHEN sent IS NULL THEN payload ELSE '{' || array_to_string([
        '"' || name || '":' || coalesce(CASE
            WHEN name = 'transactionId' AND (sent ->> name) IS NULL THEN to_json(msg_key)::VARCHAR
            WHEN name IN ('productPrice', 'productQuantity', 'totalAmount')
                AND (sent ->> name) SIMILAR TO '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' THEN sent ->> name
            ELSE json_extract(sent, '$.' || name)::VARCHAR
        END, 'null')
        FOR name IN ['transactionId', 'productId', 'productName', 'productCategory', 'productPrice', 'productQuantity',
            'productBrand', 'totalAmount', 'currency', 'customerId', 'transactionDate', 'paymentMethod']
    ], ',') || '}' END AS payload
FROM objects
