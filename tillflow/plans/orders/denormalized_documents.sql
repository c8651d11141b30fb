-- uses: current_orders
WITH entries AS (
    SELECT order_id, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS place FROM current_orders
), described AS (
    SELECT order_id, list(
        struct_insert(line, product_name := product_name, category := category)
        ORDER BY line.line_no NULLS LAST, place
    ) AS described_lines
    FROM entries LEFT JOIN products ON products.product_id = line.product_id
    WHERE line IS NOT NULL GROUP BY order_id
), assembled AS (
    SELECT *, coalesce(described_lines, []) AS lines,
        strftime(ordered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS time_text
    FROM current_orders LEFT JOIN described USING (order_id) LEFT JOIN shoppers USING (customer_id)
)
SELECT order_id,
    json_object(
        'order_id', order_id, 'ordered_at', time_text, 'currency', currency,
        'customer', json_object('customer_id', customer_id, 'segment', segment, 'country', country),
        'lines', lines
    ) AS document,
    time_text AS ordered_at, segment, len(lines)::INTEGER AS line_count,
    coalesce(array_to_string([coalesce(entry.product_name, '?') FOR entry IN lines], '|'), '') AS product_names
FROM assembled
