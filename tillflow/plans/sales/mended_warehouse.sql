-- What the sales job would store, and which messages it would reject, had they all arrived mended.
-- uses: mended_messages as sale_messages, sales_warehouse_job, streamed_sales, sales_dead_letters
SELECT w.*, product_price FROM sales_warehouse_job w
LEFT JOIN streamed_sales s ON w.transaction_id = s.transaction_id AND is_last
UNION ALL BY NAME
SELECT 'quarantine' AS target, partition_no, offset_no FROM sales_dead_letters
