SELECT *, lag(month_start) OVER career AS previous_month,
       km_per_minute / lag(km_per_minute) OVER career AS speed_ratio
FROM (
    SELECT runner_id, date_trunc('month', pickup_at)::DATE AS month_start, count(*) AS trips,
           sum(km) / sum(minutes) AS km_per_minute
    FROM courier_trips GROUP BY ALL
)
WINDOW career AS (PARTITION BY runner_id ORDER BY month_start)
