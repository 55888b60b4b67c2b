SELECT hour(order_time) AS order_hour, count(*) AS items FROM lines GROUP BY ALL
