-- uses: distinct_events
SELECT product_id,
    count(*) FILTER (event_type = 'product_view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    views / nullif(purchases, 0) AS views_per_purchase
FROM distinct_events
WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart', 'purchase')
GROUP BY product_id
