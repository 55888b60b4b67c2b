SELECT ['weekday_hour', 'weekday', 'hour', 'total'][1 + grouping(weekday, order_hour)] AS level,
       weekday, order_hour, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, strftime(order_time, '%a') AS weekday, hour(order_time) AS order_hour
    FROM customer_orders
)
GROUP BY CUBE (weekday, order_hour)
