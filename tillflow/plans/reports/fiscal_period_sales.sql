-- uses: dated_sales
SELECT (year(sales_date) - if(month(sales_date) < 4, 1, 0))::INTEGER AS fiscal_year,
    ((month(sales_date) + 8) % 12 // 3 + 1)::INTEGER AS fiscal_quarter,
    ((month(sales_date) + 8) % 12 + 1)::INTEGER AS fiscal_period,
    count(*) AS sale_count, sum(amount) AS total_sales
FROM dated_sales GROUP BY ALL
