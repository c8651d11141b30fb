WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT visitor_id, customer_id FROM shop_events
    WHERE visitor_id IS NOT NULL AND customer_id IS NOT NULL
), members (customer_id, group_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM sign_ins
    UNION ALL
    -- Each device passes the least name it has just heard of on to its accounts, until none improves.
    SELECT customer_id, min(offered)
    FROM (SELECT visitor_id, min(group_id) AS offered FROM members JOIN sign_ins USING (customer_id) GROUP BY ALL)
    JOIN sign_ins USING (visitor_id)
    JOIN recurring.members USING (customer_id)
    WHERE offered < group_id
    GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_accounts, count(DISTINCT visitor_id) AS group_devices
    FROM members JOIN sign_ins USING (customer_id) GROUP BY group_id
)
SELECT customer_id, group_id, group_accounts, group_devices FROM members JOIN sizes USING (group_id)
