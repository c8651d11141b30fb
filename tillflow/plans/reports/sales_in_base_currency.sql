-- uses: dated_sales
WITH converted AS (
    SELECT s.*, if(s.currency = 'USD', 1, r.rate) AS rate
    FROM dated_sales s ASOF LEFT JOIN (SELECT DISTINCT * FROM exchange_rates WHERE isfinite(rate) AND rate > 0) r
        ON s.currency = r.currency AND s.transaction_date >= r.valid_from
), spread AS (
    SELECT unnest(['sales_per_category', 'sales_per_day', 'sales_per_month']) AS target,
        unnest([sales_date::VARCHAR, sales_date::VARCHAR, strftime(sales_date, '%Y-%m')]) AS period,
        unnest([category, NULL, NULL]) AS category, amount, rate
    FROM converted
)
SELECT target, period, category, count(*) AS sale_count, count(*) - count(rate) AS unconverted_count,
    coalesce(sum(amount * rate), 0) AS total_sales
FROM spread GROUP BY ALL
