-- uses: streamed_sales
SELECT * EXCLUDE (partition_no, offset_no, received_at, minute_missing, sales_date, is_last),
    if(transaction_id IN (SELECT transaction_id FROM stored_sales), 'updated', 'inserted') AS outcome
FROM streamed_sales WHERE is_last
UNION ALL
SELECT * EXCLUDE (updated_at), 'kept' FROM stored_sales ANTI JOIN streamed_sales USING (transaction_id)
