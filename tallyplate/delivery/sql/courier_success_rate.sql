SELECT *, (200 * delivered + assigned) // (2 * assigned) / 100 AS success_rate
FROM (
    SELECT runner_id, count(*) AS assigned, count(*) FILTER (delivered) AS delivered
    FROM dispatches WHERE runner_id IS NOT NULL GROUP BY ALL
)
