SELECT transaction_id,
    if(updated_at < TIMESTAMPTZ '2024-10-01 00:00:00Z', 1, 2) AS poll_no,
    strftime(coalesce(transaction_date, updated_at) AT TIME ZONE 'UTC', '%Y-%m-%d') AS index_day,
    strftime(transaction_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS transaction_time,
    strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS updated_time,
    total_amount, segment
FROM stored_sales LEFT JOIN shoppers USING (customer_id)
WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00Z'
