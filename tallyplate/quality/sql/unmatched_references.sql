SELECT check_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'product_not_on_menu' AS check_name, product_id AS missing_id
    FROM purchases ANTI JOIN menu USING (product_id)
    UNION ALL SELECT 'member_without_purchase', customer_id
    FROM members ANTI JOIN purchases USING (customer_id)
    UNION ALL SELECT 'order_not_dispatched', order_id
    FROM customer_orders ANTI JOIN runner_orders USING (order_id)
    UNION ALL SELECT 'dispatch_without_lines', order_id
    FROM runner_orders ANTI JOIN customer_orders USING (order_id)
    UNION ALL SELECT 'courier_not_registered', runner_id
    FROM runner_orders ANTI JOIN runners USING (runner_id)
    UNION ALL SELECT 'pizza_not_listed', pizza_id
    FROM customer_orders ANTI JOIN pizza_names USING (pizza_id)
    UNION ALL SELECT 'pizza_without_recipe', pizza_id
    FROM customer_orders ANTI JOIN pizza_recipes USING (pizza_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
