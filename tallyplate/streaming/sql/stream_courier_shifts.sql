WITH pickups AS (
    SELECT runner_id, pickup_at,
           pickup_at >= lag(pickup_at) OVER (PARTITION BY runner_id ORDER BY pickup_at)
               + INTERVAL 120 MINUTES AS after_pause
    FROM dispatches WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY runner_id ORDER BY pickup_at) AS shift
    FROM pickups
)
SELECT runner_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup,
       count(*) AS deliveries
FROM numbered
GROUP BY runner_id, shift
