SELECT pizza_name, count(*) AS items
FROM lines JOIN pizza_names USING (pizza_id)
WHERE delivered
GROUP BY ALL
