-- uses: headed_lines
WITH parsed AS (
    SELECT *, regexp_extract(
        regexp_replace(line_text, '^\[([^\]]*)\] ([A-Z]+) ', ''),
        '\[(.*?)(?:\s+(.*?))?\] (.*)', ['component', 'attributes', 'message']
    ) AS body
    FROM headed_lines
), pieces AS (
    SELECT log_file, line_no, unnest(split) AS piece, generate_subscripts(split, 1) AS place
    FROM (SELECT *, regexp_split_to_array(body.attributes, '[, ]') AS split FROM parsed)
), pairs AS (
    SELECT log_file, line_no, split_part(piece, '=', 1) AS key, arg_max(piece, place) AS pair
    FROM pieces WHERE strpos(piece, '=') BETWEEN 2 AND length(piece) - 1 GROUP BY ALL
), joined AS (
    SELECT log_file, line_no, string_agg(pair, ',' ORDER BY key) AS metadata FROM pairs GROUP BY ALL
)
SELECT log_file, line_no, coalesce(logged_at, read_at) AS event_time, log_level,
    nullif(body.component, '') AS component, nullif(body.attributes, '') AS attributes,
    nullif(body.message, '') AS log_message, metadata,
    strftime(event_time AT TIME ZONE 'UTC', '%Y.%m.%d') AS index_day
FROM parsed LEFT JOIN joined USING (log_file, line_no)
