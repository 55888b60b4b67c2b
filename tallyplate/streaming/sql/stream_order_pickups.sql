SELECT order_id, pizza_id, order_time, runner_id, pickup_at, wait_seconds
FROM lines
WHERE pickup_at BETWEEN order_time AND order_time + INTERVAL 3 HOURS
