WITH counted AS (
    SELECT host, floor(epoch_us(scraped_at) / 1e7)::BIGINT AS slot, count(*) AS samples
    FROM (SELECT DISTINCT scraped_at, host, bean FROM metric_samples) GROUP BY ALL
), hosts AS (
    SELECT host FROM counted
    UNION SELECT unnest(['kafka-controller-', 'kafka-broker-']) || n FROM range(1, 4) numbers(n)
), slots AS (
    SELECT host, unnest((SELECT range(min(slot), max(slot) + 1) FROM counted)) AS slot FROM hosts
), states AS (
    SELECT *, samples IS NOT NULL AS is_up,
        slot - row_number() OVER (PARTITION BY host, samples IS NULL ORDER BY slot) AS stretch
    FROM slots LEFT JOIN counted USING (host, slot)
)
SELECT host,
    CASE WHEN host SIMILAR TO 'kafka-controller-[1-3]|controller.*' THEN 'kafka-controllers'
        WHEN host SIMILAR TO 'kafka-broker-[1-3]|broker1.*' THEN 'kafka-brokers'
        WHEN starts_with(host, 'broker2') THEN 'standby' END AS job,
    host || CASE WHEN job = 'standby' THEN ':9400' WHEN job IS NOT NULL THEN ':9300' END AS instance,
    to_timestamp(10 * min(slot)) AS period_start, to_timestamp(10 * max(slot) + 10) AS period_end,
    is_up, coalesce(sum(samples), 0)::BIGINT AS samples
FROM states GROUP BY host, is_up, stretch
