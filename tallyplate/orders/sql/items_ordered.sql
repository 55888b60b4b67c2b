SELECT count(*) AS items FROM lines
