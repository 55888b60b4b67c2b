SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS items,
       count(*) FILTER (has_exclusions OR has_extras) AS changed
FROM lines
WHERE order_time IS NOT NULL
GROUP BY ALL
