-- uses: current_orders, transaction_metrics
SELECT segment, count(*) AS order_count, sum(net) AS net_revenue, avg(net) AS average_order_value
FROM current_orders JOIN transaction_metrics USING (order_id) LEFT JOIN shoppers USING (customer_id)
GROUP BY ALL
