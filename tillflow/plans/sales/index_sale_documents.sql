-- uses: streamed_sales
SELECT transaction_id AS doc_id,
    json_object(
        'transactionId', transaction_id, 'productId', product_id, 'productName', product_name,
        'productCategory', product_category, 'productPrice', product_price, 'productQuantity', product_quantity,
        'productBrand', product_brand, 'totalAmount', total_amount, 'currency', currency,
        'customerId', customer_id, 'transactionDate', transaction_ms, 'paymentMethod', payment_method
    ) AS document,
    product_name, transaction_ms, total_amount
FROM (SELECT *, floor(epoch_us(transaction_date) / 1000)::BIGINT AS transaction_ms FROM streamed_sales)
WHERE is_last
