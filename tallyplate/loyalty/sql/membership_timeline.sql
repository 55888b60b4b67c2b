WITH member_days AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS ranking
    FROM (SELECT DISTINCT customer_id, order_date FROM scored_items WHERE order_date >= join_date)
)
SELECT customer_id, order_date, product_name, price,
       if(ranking IS NULL, 'N', 'Y') AS member, ranking
FROM items LEFT JOIN member_days USING (customer_id, order_date)
