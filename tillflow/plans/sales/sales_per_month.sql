-- uses: dated_sales
SELECT year(sales_date)::INTEGER AS sales_year, month(sales_date)::INTEGER AS sales_month,
    sum(amount) AS total_sales
FROM dated_sales GROUP BY ALL
