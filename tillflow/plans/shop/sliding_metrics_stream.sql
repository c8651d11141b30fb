-- uses: distinct_events
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM distinct_events WHERE abs(delay) <= 600e6
)
SELECT window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
FROM placed GROUP BY window_start
