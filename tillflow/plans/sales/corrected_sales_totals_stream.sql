-- uses: streamed_sales
SELECT sales_date, product_category AS category, sum(total_amount) AS total_sales, count(*) AS transactions
FROM streamed_sales WHERE is_last GROUP BY ALL
