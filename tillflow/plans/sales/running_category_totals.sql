-- uses: dated_sales
SELECT transaction_id, category, row_number() OVER so_far AS sale_number, sum(amount) OVER so_far AS running_total
FROM dated_sales
WINDOW so_far AS (PARTITION BY category ORDER BY transaction_date, transaction_id)
