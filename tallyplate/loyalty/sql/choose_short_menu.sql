WITH RECURSIVE bought AS MATERIALIZED (
    SELECT DISTINCT customer_id, product_id FROM items WHERE customer_id IS NOT NULL
), unreached AS (
    SELECT 0 AS place, customer_id, product_id, NULL::BIGINT AS choice FROM bought
    UNION ALL
    SELECT place + 1, customer_id, product_id,
           first(product_id) OVER (ORDER BY fans DESC, product_id)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS fans
        FROM (
            FROM unreached
            QUALIFY bool_and(product_id IS DISTINCT FROM choice) OVER (PARTITION BY customer_id)
        )
    )
    WHERE place < 10
), choices AS (
    SELECT place, product_id, count(*) AS added
    FROM unreached WHERE product_id = choice GROUP BY ALL
)
SELECT place::BIGINT AS place, product_id, product_name, buyers, added,
       sum(added) OVER (ORDER BY place) / (SELECT count(DISTINCT customer_id) FROM bought)
           AS reach_share
FROM choices
JOIN menu USING (product_id)
JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id) USING (product_id)
ORDER BY place
