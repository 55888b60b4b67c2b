WITH RECURSIVE links AS (
    SELECT DISTINCT runner_id, customer_id
    FROM lines WHERE delivered AND runner_id IS NOT NULL AND customer_id IS NOT NULL
), reach AS (
    SELECT runner_id AS origin, 'courier' AS kind, runner_id AS id FROM links
    UNION
    SELECT origin, next_kind, next_id
    FROM reach JOIN (
        SELECT 'courier' AS kind, runner_id AS id, 'customer' AS next_kind, customer_id AS next_id
        FROM links
        UNION ALL
        SELECT 'customer', customer_id, 'courier', runner_id FROM links
    ) USING (kind, id)
)
SELECT origin AS runner_id, min(id) FILTER (kind = 'courier') AS area_id,
       count(*) FILTER (kind = 'courier') AS area_couriers,
       count(*) FILTER (kind = 'customer') AS area_customers
FROM reach
GROUP BY ALL
