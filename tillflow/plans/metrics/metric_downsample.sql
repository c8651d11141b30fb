SELECT host, bean, time_bucket(INTERVAL 5 MINUTES, scraped_at) AS interval_start, count(*) AS samples,
    min(sample_value) AS min_value, max(sample_value) AS max_value, avg(sample_value) AS mean_value,
    arg_max(sample_value, scraped_at) AS last_value
FROM (SELECT DISTINCT * FROM metric_samples WHERE NOT ends_with(bean, '<>Count') AND NOT isnan(sample_value))
GROUP BY ALL
