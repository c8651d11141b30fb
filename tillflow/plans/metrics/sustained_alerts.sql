-- uses: latency_samples
WITH stepped AS (
    SELECT *, lead(scraped_at) OVER series AS next_at,
        coalesce(lag(is_above) OVER series AND lag(scraped_at) OVER series >= scraped_at - INTERVAL 30 SECONDS, false)
            AS continues
    FROM latency_samples WINDOW series AS (PARTITION BY host, bean ORDER BY scraped_at)
), breaches AS (
    SELECT *, max(scraped_at) FILTER (NOT continues) OVER (PARTITION BY host, bean ORDER BY scraped_at) AS pending_at
    FROM stepped WHERE is_above
)
SELECT host, bean, pending_at,
    min(scraped_at) FILTER (scraped_at >= pending_at + INTERVAL 60 SECONDS) AS fired_at,
    max(scraped_at) AS last_breach_at, last(next_at ORDER BY scraped_at) AS ended_at,
    count(*) AS samples, max(sample_value) AS peak_value
FROM breaches GROUP BY host, bean, pending_at
