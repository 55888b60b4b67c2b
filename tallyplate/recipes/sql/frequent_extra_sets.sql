WITH RECURSIVE held AS (
    SELECT DISTINCT rn, topping_id
    FROM requests JOIN pizza_toppings USING (topping_id) WHERE change = 'extra'
), baskets AS (
    SELECT count(DISTINCT rn) AS n FROM held
), occurrences AS (
    SELECT DISTINCT rn, []::BIGINT[] AS ids FROM held
    UNION ALL
    SELECT rn, list_append(ids, topping_id)
    FROM occurrences JOIN held USING (rn)
    WHERE len(ids) = 0 OR topping_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, topping_id)
        >= (SELECT greatest(10, n / 200) FROM baskets)
)
SELECT array_to_string(ids, ', ') AS topping_ids, len(ids) AS set_size, count(*) AS lines,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(ids) > 0
GROUP BY ids
