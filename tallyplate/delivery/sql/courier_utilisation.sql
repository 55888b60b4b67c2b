WITH rides AS (
    SELECT runner_id, pickup_at, whole_minutes > 1440 AS implausible,
           pickup_at + to_minutes(if(implausible, 0, whole_minutes)::BIGINT) AS arrival_at
    FROM (
        SELECT *, try_cast(regexp_extract(duration, '[0-9]+') AS DOUBLE) AS whole_minutes
        FROM dispatches
    )
    WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL AND whole_minutes > 0
), moments AS (
    SELECT runner_id, pickup_at AS moment, 1 AS step, implausible FROM rides
    UNION ALL
    SELECT runner_id, arrival_at, -1, false FROM rides
    UNION ALL
    SELECT runner_id, arrival_at::DATE, 0, false FROM rides WHERE arrival_at::DATE > pickup_at
), stretches AS (
    SELECT *, sum(step) OVER courier AS on_board, lead(moment) OVER courier AS until,
           epoch(until) - epoch(moment) AS length
    FROM moments
    WINDOW courier AS (PARTITION BY runner_id ORDER BY moment)
)
SELECT runner_id, moment::DATE AS work_date, count(*) FILTER (step = 1) AS rides,
       count(*) FILTER (implausible) AS implausible_rides,
       coalesce(sum(length) FILTER (on_board > 0), 0) / 60 AS busy_minutes,
       coalesce(sum(length) FILTER (on_board = 0 AND until::DATE = moment::DATE), 0) / 60
           AS idle_minutes
FROM stretches
GROUP BY runner_id, work_date
HAVING rides > 0 OR busy_minutes > 0
