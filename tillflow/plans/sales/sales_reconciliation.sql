-- uses: streamed_sales
SELECT sales_date, count(*) AS messages, sum(total_amount) AS booked_sales,
    count(*) FILTER (is_last) AS transactions,
    sum(if(is_last, total_amount, 0)) AS current_sales,
    sum(if(is_last, 0, total_amount)) AS superseded_sales
FROM streamed_sales GROUP BY ALL
