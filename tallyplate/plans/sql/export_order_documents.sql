WITH changes AS (
    SELECT rn, list(topping_name ORDER BY place) FILTER (change = 'exclusion') AS left_off,
           list(topping_name ORDER BY place) FILTER (change = 'extra') AS added
    FROM named_requests GROUP BY rn
)
SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS ordered_at, runner_id,
       delivered,
       list({
           pizza_id: pizza_id, pizza_name: pizza_name,
           exclusions: coalesce(left_off, []), extras: coalesce(added, [])
       } ORDER BY rn) AS lines
FROM lines LEFT JOIN pizza_names USING (pizza_id) LEFT JOIN changes USING (rn)
GROUP BY order_id, runner_id, delivered
