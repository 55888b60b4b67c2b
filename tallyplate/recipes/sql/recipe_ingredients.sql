SELECT pizza_name, topping_name
FROM recipe_entries
LEFT JOIN pizza_names USING (pizza_id)
LEFT JOIN pizza_toppings USING (topping_id)
ORDER BY ALL
