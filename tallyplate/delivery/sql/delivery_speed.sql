SELECT runner_id, order_id, km / nullif(minutes, 0) AS km_per_minute FROM dispatches WHERE delivered
