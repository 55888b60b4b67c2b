SELECT runner_id, count(*) AS delivered FROM dispatches WHERE dispatches.delivered GROUP BY ALL
