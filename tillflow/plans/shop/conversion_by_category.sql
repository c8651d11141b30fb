-- uses: visitor_events
WITH placed AS (
    SELECT *, min(event_time) FILTER (event_type = 'product_view') OVER (PARTITION BY visitor_id, category)
        AS first_view
    FROM visitor_events JOIN products USING (product_id) WHERE category IS NOT NULL
)
SELECT category, count(DISTINCT visitor_id) AS viewers,
    count(DISTINCT visitor_id) FILTER (event_type = 'purchase' AND event_time > first_view) AS buyers,
    buyers / viewers AS conversion_rate
FROM placed WHERE first_view IS NOT NULL GROUP BY category
