SELECT *, if(km_per_minute > median_speed, 'fast', 'slow') AS verdict
FROM (
    SELECT order_id, runner_id, km_per_minute,
           quantile_disc(km_per_minute, 0.5) OVER (PARTITION BY runner_id) AS median_speed
    FROM courier_trips
)
WHERE round(km_per_minute / median_speed, 6) NOT BETWEEN 0.25 AND 4
