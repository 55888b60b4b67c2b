SELECT order_date, product_id, count(*) AS items, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(price), 0)::BIGINT AS revenue,
       coalesce(sum(price) FILTER (join_date <= order_date), 0)::BIGINT AS member_revenue,
       if(order_date < '2021-05-18', 1, 2)::BIGINT AS refresh_no
FROM scored_items WHERE order_date IS NOT NULL
GROUP BY order_date, product_id
