-- The distinct events that have a visitor and a time, numbered in each visitor's order.
-- uses: distinct_events
SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY event_time, event_id) AS place
FROM distinct_events WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
