SELECT customer_id, count(*) FILTER (has_exclusions OR has_extras) AS changed,
       count(*) - changed AS unchanged
FROM lines
WHERE delivered
GROUP BY customer_id
