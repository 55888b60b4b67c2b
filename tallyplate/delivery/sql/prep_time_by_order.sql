SELECT order_id, wait_seconds AS prep_seconds, count(*) AS items
FROM lines
WHERE delivered
GROUP BY ALL
