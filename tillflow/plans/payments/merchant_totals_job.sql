-- uses: decode_payments
SELECT merchant_id AS msg_key,
    -- Merging into an empty object drops the null fields.
    json_merge_patch(
        '{}', json_object('merchantId', merchant_id, 'totalAmount', sum(amount), 'transactionCount', count(*))
    ) AS payload,
    sum(amount) AS total_amount, count(*) AS transaction_count
FROM decode_payments GROUP BY merchant_id
