-- uses: visitor_events
WITH stepped AS (
    SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY place) < event_time - INTERVAL 30 MINUTES
        AS follows_pause
    FROM visitor_events WHERE abs(delay) <= 7200e6
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY visitor_id ORDER BY place) AS session_no
    FROM stepped
)
SELECT visitor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY visitor_id, session_no
