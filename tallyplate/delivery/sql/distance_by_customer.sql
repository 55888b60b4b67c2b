SELECT customer_id, avg(km) AS avg_km
FROM (SELECT DISTINCT order_id, customer_id, km FROM lines WHERE delivered IS NOT NULL)
GROUP BY ALL
