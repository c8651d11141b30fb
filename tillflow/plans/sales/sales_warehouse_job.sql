-- uses: streamed_sales
SELECT unnest(['transactions', 'documents']) AS target, transaction_id, sales_date::VARCHAR AS period,
    product_category AS category, total_amount AS amount
FROM streamed_sales WHERE is_last
UNION ALL
SELECT 'sales_per_category', NULL, sales_date::VARCHAR, product_category, sum(total_amount)
FROM streamed_sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_day', NULL, sales_date::VARCHAR, NULL, sum(total_amount)
FROM streamed_sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_month', NULL, strftime(sales_date, '%Y-%m'), NULL, sum(total_amount)
FROM streamed_sales GROUP BY ALL
