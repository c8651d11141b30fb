-- uses: current_orders
WITH entries AS (
    SELECT order_id, generate_subscripts(order_lines, 1)::INTEGER AS line_position, unnest(order_lines) AS line
    FROM current_orders
)
SELECT o.order_id, revision, customer_id, ordered_at, currency, promo_code, shipping_cost, line_position,
    line.line_no, line.product_id, line.quantity, line.unit_price, line.discount_rate, line.tax_rate
FROM current_orders o LEFT JOIN entries e ON o.order_id = e.order_id AND line IS NOT NULL
