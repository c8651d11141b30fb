SELECT partition_no, time_bucket(INTERVAL 5 SECONDS, received_at) AS interval_start,
    count(*) AS records, count(*) / 5 AS per_second
FROM payment_messages GROUP BY ALL
