SELECT strftime(order_time, '%a') AS weekday, count(*) AS items FROM lines GROUP BY ALL
