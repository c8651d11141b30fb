-- uses: dated_sales
SELECT sales_date, currency, count(*) AS sale_count, sum(amount) AS total_sales FROM dated_sales GROUP BY ALL
