WITH rides AS (
    SELECT pickup_at, try_cast(regexp_extract(duration, '[0-9]+') AS DOUBLE) AS whole_minutes
    FROM dispatches WHERE pickup_at IS NOT NULL AND whole_minutes > 0
), moments AS (
    SELECT pickup_at AS moment, count(*) AS starts FROM rides GROUP BY ALL
), loads AS (
    SELECT moment, starts, count(*) AS under_way
    FROM moments JOIN rides
        ON pickup_at <= moment AND epoch(moment) < epoch(pickup_at) + 60 * whole_minutes
    GROUP BY ALL
)
SELECT moment::DATE AS pickup_date, sum(starts)::BIGINT AS rides, max(under_way) AS peak,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM loads
GROUP BY ALL
