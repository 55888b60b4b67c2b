-- The terms that the cross-check statements share, defined on the raw tables.
WITH items AS (
    SELECT * FROM purchases JOIN menu USING (product_id)
), dated_items AS (
    SELECT * FROM items WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), scored_items AS (
    SELECT items.*, members.customer_id IS NOT NULL AS enrolled, join_date,
           price * if(product_name = 'sushi', 20, 10) AS everyday_points,
           price * if(product_name = 'sushi' OR order_date - join_date BETWEEN 0 AND 6, 20, 10)
               AS points
    FROM items LEFT JOIN members ON items.customer_id = members.customer_id
), dispatches AS (
    SELECT DISTINCT *,
           coalesce(pickup_time <> 'null', false) AS delivered,
           CASE WHEN strftime(try_cast(pickup_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = pickup_time
                     AND length(pickup_time) = 19 AND pickup_time >= '0001'
                THEN try_cast(pickup_time AS TIMESTAMP) END AS pickup_at,
           try_cast(regexp_extract(distance, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS km,
           try_cast(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS minutes
    FROM runner_orders
), courier_trips AS (
    SELECT *, km / minutes AS km_per_minute
    FROM dispatches
    WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL AND km > 0 AND minutes > 0
), order_heads AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS ordered_at,
           count(*) AS items
    FROM customer_orders GROUP BY order_id
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY order_id, pizza_id, exclusions, extras) AS rn,
           (epoch_us(pickup_at) - epoch_us(order_time)) // 1000000 AS wait_seconds,
           coalesce(exclusions, '') NOT IN ('', 'null') AS has_exclusions,
           coalesce(extras, '') NOT IN ('', 'null') AS has_extras
    FROM customer_orders LEFT JOIN dispatches USING (order_id)
), list_pieces AS (
    SELECT rn, change, trim(unnest(pieces), ' ') AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT rn, 'exclusion' AS change, string_split(exclusions, ',') AS pieces FROM lines
        UNION ALL
        SELECT rn, 'extra', string_split(extras, ',') FROM lines
    )
), requests AS (
    SELECT *, try_cast(piece AS BIGINT) AS topping_id
    FROM list_pieces WHERE regexp_full_match(piece, '[0-9]+')
), named_requests AS (
    SELECT * FROM requests JOIN pizza_toppings USING (topping_id) WHERE topping_name IS NOT NULL
), recipe_entries AS (
    SELECT pizza_id, try_cast(piece AS BIGINT) AS topping_id
    FROM (
        SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS piece FROM pizza_recipes
    )
    WHERE regexp_full_match(piece, '[0-9]+')
), line_portions AS (
    SELECT rn, topping_name
    FROM (
        SELECT rn, topping_id
        FROM lines JOIN recipe_entries USING (pizza_id)
        ANTI JOIN (SELECT * FROM requests WHERE change = 'exclusion') USING (rn, topping_id)
        UNION ALL
        SELECT rn, topping_id FROM requests WHERE change = 'extra'
    ) JOIN pizza_toppings USING (topping_id)
    WHERE topping_name IS NOT NULL
)
