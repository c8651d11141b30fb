-- uses: decode_sales
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS booking_date, product_category AS category,
    sum(total_amount) AS total_sales
FROM decode_sales GROUP BY ALL
