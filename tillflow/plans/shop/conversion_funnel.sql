-- uses: visitor_events
WITH trails AS (
    SELECT string_agg(event_type, ' ' ORDER BY place) AS trail FROM visitor_events
    WHERE event_type IN ('product_view', 'add_to_cart', 'checkout', 'purchase') GROUP BY visitor_id
), steps (step_no, step_name, pattern) AS (
    VALUES
        (1, 'product_view', '.*product_view.*'),
        (2, 'add_to_cart', '.*product_view.*add_to_cart.*'),
        (3, 'checkout', '.*product_view.*add_to_cart.*checkout.*'),
        (4, 'purchase', '.*product_view.*add_to_cart.*checkout.*purchase.*')
), reached AS (
    SELECT step_no, step_name, count(trail) AS visitors
    FROM steps LEFT JOIN trails ON trail SIMILAR TO pattern GROUP BY ALL
)
SELECT *, lag(visitors) OVER (ORDER BY step_no) - visitors AS dropped,
    visitors / nullif(lag(visitors) OVER (ORDER BY step_no), 0) AS step_rate
FROM reached
