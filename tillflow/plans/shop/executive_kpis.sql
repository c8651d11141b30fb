-- uses: distinct_events
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT visitor_id) FILTER (event_type = 'purchase') AS buyers,
    buyers / nullif(visitors, 0) AS conversion_rate
FROM distinct_events WHERE event_time IS NOT NULL GROUP BY event_date
