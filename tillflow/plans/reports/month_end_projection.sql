-- uses: sales_per_day
SELECT sales_date,
    sum(total_sales) OVER (PARTITION BY date_trunc('month', sales_date) ORDER BY sales_date)
        AS month_to_date_sales,
    sum(total_sales) OVER (ORDER BY sales_date RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS daily_pace,
    (last_day(sales_date) - sales_date)::INTEGER AS days_left,
    month_to_date_sales + days_left * daily_pace AS projected_sales
FROM sales_per_day
