-- uses: sales_per_day
SELECT t.sales_date, t.total_sales,
    d.total_sales AS prior_day, w.total_sales AS prior_week, y.total_sales AS prior_year,
    t.total_sales / nullif(prior_day, 0) AS day_ratio,
    t.total_sales / nullif(prior_week, 0) AS week_ratio,
    t.total_sales / nullif(prior_year, 0) AS year_ratio
FROM sales_per_day t
LEFT JOIN sales_per_day d ON d.sales_date = t.sales_date - 1
LEFT JOIN sales_per_day w ON w.sales_date = t.sales_date - 7
LEFT JOIN sales_per_day y ON y.sales_date = t.sales_date - INTERVAL 1 YEAR
