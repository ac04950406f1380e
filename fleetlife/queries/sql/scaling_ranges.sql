SELECT split_name, dataset, column_name AS sensor, min(x) AS min_before, max(x) AS max_before,
    min(scaled) AS min_after, max(scaled) AS max_after
FROM scaled_cells
WHERE column_no > 3 AND x IS NOT NULL
GROUP BY ALL
