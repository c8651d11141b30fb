-- uses: streamed_sales
SELECT partition_no, offset_no, transaction_id,
    sum(total_amount) OVER (PARTITION BY product_category ORDER BY arrival) AS category_total,
    sum(total_amount) OVER (PARTITION BY sales_date ORDER BY arrival) AS day_total,
    sum(total_amount) OVER (PARTITION BY date_trunc('month', sales_date) ORDER BY arrival) AS month_total
FROM (SELECT *, (received_at, partition_no, offset_no) AS arrival FROM streamed_sales)
