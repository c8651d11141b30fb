-- uses: decode_sales
SELECT partition_no, offset_no, transaction_id, s.customer_id, s.product_id, total_amount,
    c.customer_id IS NOT NULL AS known_customer, segment, country, sales_region, category AS catalog_category
FROM decode_sales s
LEFT JOIN shoppers c ON c.customer_id = s.customer_id
LEFT JOIN products p ON p.product_id = s.product_id
