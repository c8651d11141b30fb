-- uses: distinct_events
WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS n,
        list(delay / 1000 ORDER BY delay) AS delays
    FROM distinct_events WHERE delay IS NOT NULL GROUP BY ALL
)
SELECT hour_start, n AS event_count,
    delays[(50 * n + 99) // 100] AS p50_ms, delays[(95 * n + 99) // 100] AS p95_ms,
    delays[(99 * n + 99) // 100] AS p99_ms, delays[n] AS max_ms
FROM hours
