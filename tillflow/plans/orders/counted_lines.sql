-- The lines of current orders that have a quantity and a price, with their amounts and catalogue details.
-- uses: current_orders
WITH entries AS (
    SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_position
    FROM current_orders
)
SELECT order_id, ordered_at, promo_code, line_position, line.product_id, line.quantity, category, unit_cost,
    coalesce(line.discount_rate, 0) AS rate,
    line.quantity * line.unit_price AS gross, gross * rate AS discount, gross - discount AS net,
    net * coalesce(line.tax_rate, 0) AS tax
FROM entries LEFT JOIN products ON products.product_id = line.product_id
WHERE gross IS NOT NULL
