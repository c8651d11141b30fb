WITH countries AS (
    SELECT sales_region, country, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers,
        sum(coalesce(total_amount, 0)) AS revenue
    FROM stored_sales LEFT JOIN shoppers USING (customer_id) GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY sales_region), 0) AS region_share FROM countries
