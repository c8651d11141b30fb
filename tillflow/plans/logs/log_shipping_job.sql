-- uses: event_lines
WITH events AS (
    SELECT log_file, first_line, count(*) AS line_count,
        string_agg(line_text, chr(10) ORDER BY line_no) AS message, arg_min(read_at, line_no) AS read_at
    FROM event_lines GROUP BY ALL
), dissected AS (
    SELECT *, CASE WHEN message SIMILAR TO '(?s)\[(.*?)\] (.*?) \[(.*?)\] (.*)'
        THEN regexp_extract(message, '(?s)^\[(.*?)\] (.*?) \[(.*?)\] (.*)', ['time', 'level', 'part', 'rest'])
    END AS parsed
    FROM events
)
SELECT log_file, first_line, line_count, message, 'kafka' AS log_type,
    parsed.time AS parsed_timestamp, parsed.level AS log_level, parsed.part AS raft_manager,
    parsed.rest AS parsed_message, strftime(read_at AT TIME ZONE 'UTC', '%Y.%m.%d') AS index_day
FROM dissected
