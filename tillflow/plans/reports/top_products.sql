WITH sold AS (
    SELECT product_category AS category, product_id,
        round(sum(coalesce(total_amount, 0)), 2) AS revenue, sum(coalesce(product_quantity, 0))::BIGINT AS units
    FROM stored_sales WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER
        AS product_rank,
    product_id, revenue, units
FROM sold QUALIFY product_rank <= 5
