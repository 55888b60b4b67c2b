SELECT topping_name, count(*) AS portions
FROM line_portions JOIN lines USING (rn)
WHERE delivered
GROUP BY ALL
ORDER BY portions DESC, topping_name
