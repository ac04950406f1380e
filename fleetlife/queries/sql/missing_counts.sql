SELECT split_name, dataset, column_name, count(*) AS n_rows,
    count(*) FILTER (raw IS NULL) AS n_missing, count(*) FILTER (isinf(raw)) AS n_infinite,
    count(DISTINCT engine_id) FILTER (x IS NULL) AS n_engines_affected
FROM cells
GROUP BY ALL
