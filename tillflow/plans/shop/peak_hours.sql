-- uses: distinct_events
SELECT isodow(event_time AT TIME ZONE 'UTC')::INTEGER AS weekday_no,
    hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
    count(*) AS purchases, sum(coalesce(amount, 0)) AS revenue
FROM distinct_events WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY ALL
