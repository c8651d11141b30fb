-- uses: counted_lines
SELECT order_id, line_position::INTEGER AS line_position, product_id, promo_id, discount
FROM counted_lines l
LEFT JOIN promotions p
    ON lower(trim(p.promo_code, ' ')) = lower(trim(l.promo_code, ' '))
    AND ordered_at >= starts_at AND (ends_at IS NULL OR ordered_at < ends_at)
    AND (p.category IS NULL OR p.category = l.category)
QUALIFY row_number() OVER (PARTITION BY order_id, line_position ORDER BY starts_at DESC, promo_id) = 1
