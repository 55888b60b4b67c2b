WITH listed AS (
    SELECT rn,
           string_agg(topping_name, ', ' ORDER BY topping_name)
               FILTER (change = 'exclusion') AS off,
           string_agg(topping_name, ', ' ORDER BY topping_name)
               FILTER (change = 'extra') AS added
    FROM (SELECT DISTINCT rn, change, topping_name FROM named_requests)
    GROUP BY rn
)
SELECT order_id, pizza_id, pizza_name,
       coalesce(off, '') AS exclusions, coalesce(added, '') AS extras,
       pizza_name || concat(' - Exclude ' || nullif(off, ''), ' - Extra ' || nullif(added, ''))
           AS label
FROM lines LEFT JOIN listed USING (rn) LEFT JOIN pizza_names USING (pizza_id)
