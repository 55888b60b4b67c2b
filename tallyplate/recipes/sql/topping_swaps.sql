WITH removed AS (
    SELECT *, count(*) OVER (PARTITION BY excluded_name) AS excluding
    FROM (
        SELECT DISTINCT rn, topping_name AS excluded_name
        FROM named_requests WHERE change = 'exclusion'
    )
), added AS (
    SELECT DISTINCT rn, topping_name AS added_name FROM named_requests WHERE change = 'extra'
)
SELECT excluded_name, added_name, count(*) AS lines, count(*) / min(excluding) AS share
FROM removed JOIN added USING (rn)
GROUP BY ALL
