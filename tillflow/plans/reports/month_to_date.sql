-- uses: sales_per_category
SELECT sales_date, s.category, total_sales AS day_sales,
    sum(total_sales) OVER (PARTITION BY s.category, date_trunc('month', sales_date) ORDER BY sales_date)
        AS month_to_date_sales,
    target_amount AS budget,
    month_to_date_sales / nullif(budget, 0) AS budget_share
FROM sales_per_category s
LEFT JOIN sales_targets t
    ON period_kind = 'month' AND t.category = s.category AND period_start = date_trunc('month', sales_date)
