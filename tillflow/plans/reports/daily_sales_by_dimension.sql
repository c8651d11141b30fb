-- uses: dated_sales
WITH tripled AS (
    SELECT sales_date, amount,
        unnest(['category', 'region', 'segment']) AS dimension,
        unnest([category, sales_region, segment]) AS dimension_value
    FROM dated_sales LEFT JOIN shoppers USING (customer_id)
)
SELECT sales_date, dimension, dimension_value, count(*) AS sale_count, sum(amount) AS total_sales
FROM tripled GROUP BY ALL
