-- uses: visitor_events
WITH stepped AS (
    SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY place) < event_time - INTERVAL 30 MINUTES
        AS follows_pause
    FROM visitor_events
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY visitor_id ORDER BY place) AS session_no
    FROM stepped
), sessions AS (
    SELECT (min(event_time) AT TIME ZONE 'UTC')::DATE AS session_date,
        max(place) FILTER (event_type = 'add_to_cart') AS last_addition,
        coalesce(max(place) FILTER (event_type = 'purchase'), 0) AS last_purchase
    FROM numbered GROUP BY visitor_id, session_no
)
SELECT session_date, count(*) AS cart_sessions,
    count(*) FILTER (last_purchase < last_addition) AS abandoned_sessions,
    abandoned_sessions / cart_sessions AS abandonment_rate
FROM sessions WHERE last_addition IS NOT NULL GROUP BY session_date
