-- uses: dated_sales
SELECT (4 - grouping(month_start) - grouping(sales_region) - grouping(country) - grouping(category))::INTEGER
        AS depth,
    month_start, sales_region, country, category, count(*) AS sale_count, sum(amount) AS total_sales
FROM (SELECT *, date_trunc('month', sales_date)::DATE AS month_start FROM dated_sales)
LEFT JOIN shoppers USING (customer_id)
GROUP BY ROLLUP (month_start, sales_region, country, category)
HAVING count(*) > 0
