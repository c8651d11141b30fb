-- uses: metrics_export_job
WITH alerts(alert_name, metric_name, direction, bound, hold, severity, summary, description) AS (
    VALUES ('KafkaHighRequestLatency', 'kafka_request_latency_ms', 1, 100, INTERVAL 60 SECONDS, 'warning',
            'High Request Latency in Kafka', 'Request latency is above 100ms for more than 1 minute.'),
        ('WorkersBusy', 'kafka_server_workerpool_idle_percent', -1, 0.5, INTERVAL 20 SECONDS, 'critical',
            'Few idle workers', NULL)
), samples AS (
    SELECT *, coalesce(NOT isnan(sample_value) AND direction * sample_value > direction * bound, false) AS breached
    FROM metrics_export_job JOIN alerts USING (metric_name)
    QUALIFY row_number() OVER (PARTITION BY alert_name, instance, labels, scraped_at ORDER BY bean) = 1
), stepped AS (
    SELECT *, lead(scraped_at) OVER series AS next_at,
        coalesce(lag(breached) OVER series AND lag(scraped_at) OVER series >= scraped_at - INTERVAL 30 SECONDS, false)
            AS continues
    FROM samples WINDOW series AS (PARTITION BY alert_name, instance, labels ORDER BY scraped_at)
), breaches AS (
    SELECT *, max(scraped_at) FILTER (NOT continues)
        OVER (PARTITION BY alert_name, instance, labels ORDER BY scraped_at) AS pending_since
    FROM stepped WHERE breached
), runs AS (
    SELECT alert_name, job, instance, metric_name, labels, pending_since, severity, summary, description,
        min(scraped_at) FILTER (scraped_at >= pending_since + hold) AS firing,
        last(next_at ORDER BY scraped_at) AS resolved
    FROM breaches GROUP BY ALL HAVING firing IS NOT NULL
)
SELECT alert_name, job, instance, metric_name, labels, pending_since, status, notified_at,
    severity, summary, description
FROM runs UNPIVOT (notified_at FOR status IN (firing, resolved))
