-- uses: first_matches
SELECT scraped_at, host, bean,
    if(starts_with(host, 'controller'), 'kafka-controllers', 'kafka-brokers') AS job, host || ':9300' AS instance,
    metric_name, metric_type, labels, sample_value
FROM first_matches
