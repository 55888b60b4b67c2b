SELECT runner_id, sign(seconds) * ((abs(seconds) + 3 * waits) // (6 * waits)) / 10 AS avg_minutes
FROM (
    SELECT runner_id, sum(wait_seconds) AS seconds, count(wait_seconds) AS waits
    FROM lines WHERE delivered GROUP BY ALL
)
