WITH merged AS (
    SELECT order_id, pizza_id, flatten(list(string_split(exclusions, ', '))) AS off_pieces,
           flatten(list(string_split(extras, ', '))) AS added_pieces
    FROM customer_orders WHERE exclusions IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT order_id, pizza_id,
           (SELECT string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name) FROM pizza_toppings
            WHERE list_contains(off_pieces, topping_id::VARCHAR)) AS off,
           (SELECT string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name) FROM pizza_toppings
            WHERE list_contains(added_pieces, topping_id::VARCHAR)) AS added
    FROM merged
)
SELECT order_id, pizza_id, pizza_name,
       coalesce(off, '') AS exclusions, coalesce(added, '') AS extras,
       pizza_name || concat(' - Exlude ' || nullif(off, ''), ' - Extra ' || nullif(added, ''))
           AS label
FROM listed LEFT JOIN pizza_names USING (pizza_id)
