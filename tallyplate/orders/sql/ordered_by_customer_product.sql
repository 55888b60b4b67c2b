SELECT customer_id, pizza_name, count(*) AS items
FROM lines JOIN pizza_names USING (pizza_id)
GROUP BY ALL
