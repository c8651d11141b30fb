SELECT date_trunc('second', received_at) AS second_start, count(*) AS records,
    (sum(count(*)) OVER (ORDER BY second_start))::BIGINT AS total_records
FROM payment_messages GROUP BY second_start
