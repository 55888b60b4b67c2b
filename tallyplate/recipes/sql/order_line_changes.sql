SELECT order_id, pizza_id, change,
       row_number() OVER (PARTITION BY rn, change ORDER BY place) AS position,
       topping_id, topping_name
FROM requests JOIN lines USING (rn) LEFT JOIN pizza_toppings USING (topping_id)
WHERE length(piece) <= 18
