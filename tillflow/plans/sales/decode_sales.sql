-- uses: inspected_sales
SELECT * EXCLUDE (msg_key, payload, text_fields, reason) FROM inspected_sales WHERE reason IS NULL
