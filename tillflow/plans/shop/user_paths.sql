-- uses: visitor_events
WITH steps AS (
    SELECT *, lag(to_page) OVER visit AS from_page, lag(event_time) OVER visit AS left_at
    FROM (SELECT *, regexp_extract(page_path, '^[^?#]*') AS to_page FROM visitor_events WHERE page_path IS NOT NULL)
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY place)
), pairs AS (
    SELECT from_page, to_page, count(*) AS moves, count(DISTINCT visitor_id) AS visitors
    FROM steps WHERE from_page <> to_page AND left_at >= event_time - INTERVAL 30 MINUTES GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY moves DESC, from_page, to_page))::INTEGER AS path_rank, *
FROM pairs QUALIFY path_rank <= 20
