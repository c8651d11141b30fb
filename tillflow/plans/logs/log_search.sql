-- uses: event_lines
SELECT log_file, first_line, arg_min(host, line_no) AS host, arg_min(line_text, line_no) AS headline,
    sum(len([word FOR word IN words IF word IN ('timeout', 'peer')]))::BIGINT AS hits
FROM (SELECT *, regexp_extract_all(lower(line_text), '[\p{L}\p{N}]+') AS words FROM event_lines)
GROUP BY log_file, first_line
HAVING bool_or(list_contains(words, 'timeout')) AND bool_or(list_contains(words, 'peer'))
