WITH checked AS (
    SELECT transaction_id, concat_ws(',',
        CASE WHEN trim(transaction_id, ' ') = '' THEN 'missing_id' END,
        CASE WHEN transaction_date IS NULL THEN 'missing_time' END,
        CASE WHEN product_price IS NULL OR isnan(product_price) OR product_price <= 0 THEN 'bad_price' END,
        CASE WHEN product_quantity IS NULL OR product_quantity <= 0 THEN 'bad_quantity' END,
        CASE WHEN total_amount IS NULL OR abs(total_amount - product_price * product_quantity) > 0.01
            THEN 'bad_total' END
    ) AS reasons
    FROM stored_sales
)
SELECT transaction_id, reasons = '' AS is_valid, reasons FROM checked
