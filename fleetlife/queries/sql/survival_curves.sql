SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY dataset ORDER BY age) AS survival
FROM life_table
