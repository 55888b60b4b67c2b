SELECT count(*) AS orders,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS minutes_per_pizza,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS base_minutes,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (
    SELECT items AS x, (epoch_us(pickup_at) - epoch_us(ordered_at)) // 1000000 / 60 AS y
    FROM order_heads JOIN dispatches USING (order_id)
)
WHERE y IS NOT NULL
