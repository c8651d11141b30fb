WITH days AS (
    SELECT (coalesce(transaction_date, updated_at) AT TIME ZONE 'UTC')::DATE AS index_date, count(*) AS row_count
    FROM stored_sales GROUP BY ALL
)
SELECT index_date, (DATE '2025-01-01' - index_date)::INTEGER AS age_days,
    CASE WHEN age_days < 30 THEN 'hot' WHEN age_days < 180 THEN 'warm' ELSE 'cold' END AS tier, row_count
FROM days
