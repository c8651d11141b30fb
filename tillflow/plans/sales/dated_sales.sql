-- The stored sales that have a time, with their UTC day and an amount that is never null.
SELECT *,
    (transaction_date AT TIME ZONE 'UTC')::DATE AS sales_date,
    product_category AS category,
    coalesce(total_amount, 0) AS amount
FROM stored_sales
WHERE transaction_date IS NOT NULL
