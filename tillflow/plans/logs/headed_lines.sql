-- The distinct log lines with the level and time of their header, where they have one.
SELECT *,
    nullif(regexp_extract(line_text, '^\[([^\]]*)\] ([A-Z]+) ', 2), '') AS log_level,
    regexp_extract(line_text, '^\[([^\]]*)\] ([A-Z]+) ', 1) AS time_text,
    CASE WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}'
        THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' END AS logged_at
FROM (SELECT DISTINCT * FROM log_lines)
