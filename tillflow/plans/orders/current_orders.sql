-- Each order's highest revision, once.
SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) = 1
