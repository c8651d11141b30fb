-- uses: sustained_alerts
SELECT host, bean, pending_at AS pending_since, 'firing' AS status, fired_at AS notified_at, 'warning' AS severity
FROM sustained_alerts WHERE fired_at IS NOT NULL
UNION ALL
SELECT host, bean, pending_at, 'resolved', ended_at, 'warning'
FROM sustained_alerts WHERE fired_at IS NOT NULL AND ended_at IS NOT NULL
