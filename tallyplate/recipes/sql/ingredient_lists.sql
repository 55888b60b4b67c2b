WITH listed AS (
    SELECT rn,
           string_agg(if(times > 1, times || 'x', '') || topping_name, ', ' ORDER BY topping_name)
               AS listing
    FROM (SELECT rn, topping_name, count(*) AS times FROM line_portions GROUP BY ALL)
    GROUP BY rn
)
SELECT rn, order_id, pizza_id, pizza_name || coalesce(': ' || listing, '') AS ingredient_list
FROM lines LEFT JOIN listed USING (rn) LEFT JOIN pizza_names USING (pizza_id)
ORDER BY rn
