WITH steps AS (
    SELECT *, lag(sample_value) OVER series AS value_before,
        (epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER series)) / 1e6 AS step_seconds
    FROM (SELECT DISTINCT * FROM metric_samples WHERE ends_with(bean, '<>Count') AND NOT isnan(sample_value))
    WINDOW series AS (PARTITION BY host, bean ORDER BY scraped_at)
)
SELECT host, bean, time_bucket(INTERVAL 1 MINUTE, scraped_at) AS minute_start,
    sum(if(sample_value < value_before, sample_value, sample_value - value_before)) AS increase,
    count(*) FILTER (sample_value < value_before) AS resets,
    increase / sum(step_seconds) AS per_second
FROM steps WHERE value_before IS NOT NULL GROUP BY host, bean, minute_start
