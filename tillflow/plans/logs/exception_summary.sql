-- uses: event_lines
WITH named AS (
    SELECT *, nullif(
        regexp_extract(line_text, '^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|$)', 1), ''
    ) AS name
    FROM event_lines
), events AS (
    SELECT arg_min(name, line_no) AS exception_name, arg_max(name, line_no) AS root_cause,
        arg_min(host, line_no) AS host, arg_min(read_at, line_no) AS read_at
    FROM named GROUP BY log_file, first_line
)
SELECT exception_name, root_cause, count(*) AS event_count, count(DISTINCT host) AS host_count,
    min(read_at) AS first_seen, max(read_at) AS last_seen
FROM events WHERE exception_name IS NOT NULL GROUP BY ALL
