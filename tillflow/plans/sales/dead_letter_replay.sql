-- uses: mended_warehouse, sales_dead_letters
SELECT w.*, reason FROM mended_warehouse w LEFT JOIN sales_dead_letters USING (partition_no, offset_no)
