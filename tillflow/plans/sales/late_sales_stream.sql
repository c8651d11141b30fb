-- uses: streamed_sales
SELECT sales_date, count(*) AS sale_count, sum(total_amount) AS total_sales,
    count(*) FILTER (is_late) AS late_count, sum(if(is_late, total_amount, 0)) AS late_sales
FROM (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE > sales_date AS is_late FROM streamed_sales)
GROUP BY ALL
