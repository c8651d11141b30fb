SELECT partition_no,
    lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) + 1 AS first_missing,
    offset_no - 1 AS last_missing, offset_no - first_missing AS missing_count, received_at AS resumed_at
FROM payment_messages QUALIFY missing_count > 0
