-- uses: sales_per_category
SELECT sales_date, category, sum(total_sales) OVER (PARTITION BY category ORDER BY sales_date) AS total_sales
FROM sales_per_category
