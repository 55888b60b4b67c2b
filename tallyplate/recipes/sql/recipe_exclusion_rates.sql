SELECT pizza_id, topping_id, topping_name, count(*) AS lines, count(change) AS excluded,
       count(change) / count(*) AS exclusion_rate
FROM lines
JOIN (SELECT DISTINCT * FROM recipe_entries WHERE topping_id IS NOT NULL) USING (pizza_id)
LEFT JOIN (SELECT DISTINCT rn, topping_id, change FROM requests WHERE change = 'exclusion')
    USING (rn, topping_id)
LEFT JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
