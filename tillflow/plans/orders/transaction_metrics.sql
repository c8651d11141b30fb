-- uses: current_orders, counted_lines
WITH sums AS (
    SELECT order_id, coalesce(sum(quantity), 0)::BIGINT AS item_count,
        coalesce(sum(gross), 0) AS gross, coalesce(sum(discount), 0) AS discount,
        coalesce(sum(net), 0) AS net, coalesce(sum(tax), 0) AS tax, coalesce(shipping_cost, 0) AS shipping,
        CASE WHEN count(unit_cost) = count(quantity) THEN coalesce(sum(quantity * unit_cost), 0) END AS cost
    FROM current_orders LEFT JOIN counted_lines USING (order_id) GROUP BY order_id, shipping_cost
)
SELECT * EXCLUDE (cost), net + tax + shipping AS total_value, round(net - cost, 6) AS margin FROM sums
