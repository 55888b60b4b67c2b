WITH pieces AS (
    SELECT *, if(regexp_full_match(piece, '[0-9]{1,18}'), try_cast(piece AS BIGINT), NULL) AS id
    FROM list_pieces
), parsed AS (
    SELECT rn,
           list(id ORDER BY place) FILTER (id IS NOT NULL AND change = 'exclusion') AS off,
           list(id ORDER BY place) FILTER (id IS NOT NULL AND change = 'extra') AS added,
           bool_or(id IS NULL AND piece NOT IN ('', 'null')) AS garbled,
           bool_or(id IS NOT NULL AND topping_id IS NULL) AS has_unknown
    FROM pieces LEFT JOIN pizza_toppings ON id = topping_id
    GROUP BY rn
)
SELECT order_id, customer_id, pizza_id, order_time,
       coalesce(off, []) AS exclusion_ids, coalesce(added, []) AS extra_ids,
       CASE WHEN customer_id IS NULL OR pizza_id IS NULL OR order_time IS NULL THEN 'missing_value'
            WHEN pizza_id NOT IN (SELECT pizza_id FROM pizza_names) THEN 'unknown_pizza'
            WHEN garbled THEN 'bad_list'
            WHEN has_unknown THEN 'unknown_topping' END AS problem
FROM lines LEFT JOIN parsed USING (rn)
