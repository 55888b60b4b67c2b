WITH held AS (
    SELECT DISTINCT customer_id, order_date, product_id FROM dated_items
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM held
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_both,
           a.visits AS visits_a, b.visits AS visits_b
    FROM counted a JOIN counted b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, visits_both * (SELECT count(DISTINCT (customer_id, order_date)) FROM held)
              / (visits_a * visits_b) AS lift
FROM pairs
