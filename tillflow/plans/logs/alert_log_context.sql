-- uses: sustained_alerts, headed_lines
SELECT a.host, bean, pending_at,
    count(*) FILTER (log_level = 'WARN') AS warnings,
    count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
    min(logged_at) FILTER (log_level IN ('ERROR', 'FATAL')) AS first_error_at
FROM sustained_alerts a
LEFT JOIN headed_lines l
    ON l.host = a.host AND logged_at BETWEEN pending_at - INTERVAL 60 SECONDS AND last_breach_at
WHERE fired_at IS NOT NULL
GROUP BY ALL
