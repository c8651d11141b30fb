SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS messages,
    sum(coalesce(strlen(payload), 0))::BIGINT AS raw_bytes,
    raw_bytes / messages AS mean_bytes,
    raw_bytes / 5 * 3 AS stored_bytes,
    stored_bytes * pow(1.2, 5) AS stored_bytes_in_5_years
FROM payment_messages GROUP BY hour_start
