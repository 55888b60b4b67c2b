SELECT order_id,
       coalesce(list_sort(list(DISTINCT customer_id) FILTER (customer_id IS NOT NULL)), [])
           AS customer_ids,
       count(*) FILTER (affected) AS pizzas, count(order_time) FILTER (affected) > 0 AS certain,
       CASE delivered WHEN true THEN 'delivered' WHEN false THEN 'failed' ELSE 'placed' END
           AS status
FROM (
    SELECT *, rn IN (SELECT rn FROM line_portions WHERE topping_name = 'Capers')
              AND coalesce(order_time::DATE BETWEEN '2021-03-01' AND '2021-03-31', true) AS affected
    FROM lines
)
GROUP BY order_id, delivered
HAVING pizzas > 0
