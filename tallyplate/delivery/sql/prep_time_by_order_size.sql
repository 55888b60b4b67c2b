WITH batches AS (
    SELECT order_id, wait_seconds, count(*) AS items FROM lines WHERE delivered GROUP BY ALL
)
SELECT items, sign(seconds) * ((abs(seconds) + 3 * waits) // (6 * waits)) / 10 AS avg_minutes
FROM (
    SELECT items, sum(wait_seconds) AS seconds, count(wait_seconds) AS waits
    FROM batches GROUP BY ALL
)
