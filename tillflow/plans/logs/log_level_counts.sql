-- uses: headed_lines
SELECT host, time_bucket(INTERVAL 1 HOUR, coalesce(logged_at, read_at)) AS hour_start, log_level,
    count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY host, hour_start) AS share
FROM headed_lines WHERE log_level IS NOT NULL GROUP BY host, hour_start, log_level
