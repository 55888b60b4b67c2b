SELECT topping_name, count(*) AS portions, count(*) FILTER (NOT delivered) AS wasted,
       wasted / portions AS wasted_share
FROM line_portions JOIN lines USING (rn)
WHERE delivered IS NOT NULL
GROUP BY topping_name
