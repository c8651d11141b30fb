WITH sales AS (
    SELECT * REPLACE (product_price * product_quantity AS total_amount),
        strftime(transaction_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS date_text
    FROM stored_sales
)
SELECT transaction_id AS msg_key,
    json_object(
        'transactionId', transaction_id, 'productId', product_id, 'productName', product_name,
        'productCategory', product_category, 'productPrice', product_price, 'productQuantity', product_quantity,
        'productBrand', product_brand, 'totalAmount', total_amount, 'currency', currency,
        'customerId', customer_id, 'transactionDate', date_text, 'paymentMethod', payment_method
    ) AS payload,
    product_name, date_text, total_amount
FROM sales
