WITH standard AS (
    SELECT pizza_id, unnest(string_split(toppings, ', ')) AS piece
    FROM pizza_recipes WHERE toppings NOT IN ('', 'null')
), entries AS (
    SELECT rn,
           NOT (has_exclusions AND list_contains(string_split(exclusions, ', '), piece)) AS kept,
           if(list_contains(string_split(extras, ', '), piece), '2x ', '') || topping_name AS entry
    FROM lines JOIN standard USING (pizza_id)
    LEFT JOIN pizza_toppings ON piece = topping_id::VARCHAR
), listed AS (
    SELECT rn, bool_or(kept) AS keeps_any,
           string_agg(DISTINCT entry, ', ' ORDER BY entry) FILTER (kept) AS listing
    FROM entries GROUP BY rn
)
SELECT rn, order_id, pizza_id, pizza_name || ' - ' || coalesce(listing, '') AS ingredient_list
FROM lines LEFT JOIN listed USING (rn) LEFT JOIN pizza_names USING (pizza_id)
WHERE keeps_any IS NOT false
ORDER BY rn
