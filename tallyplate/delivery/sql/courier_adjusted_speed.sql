WITH RECURSIVE logs AS (
    SELECT runner_id, hour(pickup_at) AS hour, ln(km_per_minute) AS y FROM courier_trips
), effects AS (
    SELECT 1 AS sweep, runner_id, count(*) AS trips, avg(y) AS effect FROM logs GROUP BY runner_id
    UNION ALL
    SELECT sweep + 1, runner_id, count(*), avg(y - hour_effect)
    FROM logs JOIN (
        SELECT sweep, hour, avg(y - effect) AS hour_effect
        FROM logs JOIN effects USING (runner_id) WHERE sweep < 10 GROUP BY sweep, hour
    ) USING (hour)
    GROUP BY sweep, runner_id
)
SELECT runner_id, trips, exp(effect) AS adjusted_km_per_minute FROM effects WHERE sweep = 10
