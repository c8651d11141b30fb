-- uses: event_lines
SELECT log_file, first_line, max(line_no) AS last_line, count(*) AS line_count,
    string_agg(line_text, chr(10) ORDER BY line_no) AS message
FROM event_lines GROUP BY ALL
