-- uses: dated_sales
SELECT sales_date, category, sum(amount) AS total_sales FROM dated_sales GROUP BY ALL
