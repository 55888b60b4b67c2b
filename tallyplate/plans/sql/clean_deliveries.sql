SELECT order_id, runner_id, delivered, pickup_at, km, minutes,
       CASE WHEN NOT delivered THEN NULL
            WHEN runner_id IS NULL THEN 'no_courier'
            WHEN pickup_at IS NULL THEN 'bad_pickup'
            WHEN coalesce(km, 0) = 0 THEN 'bad_distance'
            WHEN coalesce(minutes, 0) = 0 THEN 'bad_duration' END AS problem
FROM dispatches
