-- The distinct log lines, each with the first line number of its event.
WITH counted AS (
    SELECT *, count(*) FILTER (line_text[1] = '[') OVER (PARTITION BY log_file ORDER BY line_no) AS event_no
    FROM (SELECT DISTINCT * FROM log_lines)
)
SELECT *, min(line_no) OVER (PARTITION BY log_file, event_no) AS first_line FROM counted
