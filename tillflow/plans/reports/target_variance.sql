-- uses: sales_per_category
WITH targets AS (
    SELECT period_start AS sales_date, category, target_amount FROM sales_targets WHERE period_kind = 'day'
)
SELECT sales_date, category, coalesce(total_sales, 0) AS actual, target_amount,
    round(actual - target_amount, 6) AS variance,
    actual / nullif(target_amount, 0) AS attainment,
    round(attainment, 6) < 0.9 OR round(attainment, 6) > 1.1 AS breached
FROM sales_per_category FULL JOIN targets USING (sales_date, category)
