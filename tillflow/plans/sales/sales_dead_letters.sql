-- uses: inspected_sales
SELECT partition_no, offset_no, msg_key, payload, reason FROM inspected_sales WHERE reason IS NOT NULL
