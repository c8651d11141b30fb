-- Each shop event once, with the microseconds between its own time and its arrival.
SELECT DISTINCT *, epoch_us(received_at) - epoch_us(event_time) AS delay FROM shop_events
