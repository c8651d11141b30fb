-- uses: counted_lines
SELECT category,
    CASE WHEN rate <= 0 THEN 'none' WHEN rate < 0.1 THEN 'low' WHEN rate < 0.25 THEN 'medium' ELSE 'high' END
        AS band,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(gross) AS gross, sum(discount) AS revenue_given_up
FROM counted_lines GROUP BY ALL
