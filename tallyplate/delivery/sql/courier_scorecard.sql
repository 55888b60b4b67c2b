SELECT runner_id, registration_date, count(order_id) AS assigned,
       count(*) FILTER (delivered) AS delivered,
       coalesce(sum(items) FILTER (delivered), 0)::BIGINT AS pizzas,
       coalesce(sum(km) FILTER (delivered), 0) AS total_km,
       avg((epoch_us(pickup_at) - epoch_us(ordered_at)) // 1000000) / 60 AS avg_pickup_minutes
FROM dispatches LEFT JOIN order_heads USING (order_id) FULL JOIN runners USING (runner_id)
WHERE runner_id IS NOT NULL
GROUP BY ALL
