WITH spaced AS (
    SELECT *, epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER (PARTITION BY host ORDER BY scraped_at)) AS gap
    FROM (SELECT DISTINCT * FROM metric_samples)
)
SELECT host,
    if(starts_with(host, 'controller'), 'kafka-controllers', 'kafka-brokers') AS job, host || ':9300' AS instance,
    count(*) AS samples, count(DISTINCT bean) AS series, count(DISTINCT scraped_at) AS scrapes,
    max(scraped_at) AS last_scrape_at, sum(greatest(round(gap / 1e7) - 1, 0))::BIGINT AS missed_scrapes
FROM spaced GROUP BY host
