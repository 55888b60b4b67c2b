SELECT registration_date - ((isodow(registration_date) + 2) % 7)::INT AS week_start,
       count(*) AS signups
FROM runners
GROUP BY ALL
