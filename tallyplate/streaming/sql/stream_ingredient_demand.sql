SELECT time_bucket(INTERVAL 6 HOURS, order_time) - to_hours(back) AS window_start, topping_name,
       count(*) AS portions
FROM (
    SELECT order_time, topping_name, unnest([0, 6, 12, 18]) AS back
    FROM line_portions JOIN lines USING (rn) WHERE order_time IS NOT NULL
)
GROUP BY ALL
