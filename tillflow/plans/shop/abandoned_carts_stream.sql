-- uses: visitor_events
WITH timely AS (SELECT * FROM visitor_events WHERE product_id IS NOT NULL AND abs(delay) <= 7200e6)
SELECT event_id, visitor_id, product_id, event_time + INTERVAL 60 MINUTES AS abandoned_at
FROM timely added
WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM timely
    WHERE event_type IN ('purchase', 'remove_from_cart')
        AND visitor_id = added.visitor_id AND product_id = added.product_id
        AND event_time BETWEEN added.event_time AND added.event_time + INTERVAL 60 MINUTES
)
