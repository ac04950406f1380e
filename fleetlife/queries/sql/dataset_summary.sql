SELECT split_name, dataset, n_delivered, n_rows, n_engines, n_settings, n_sensors,
    2 + n_settings + n_sensors AS n_columns, operating_conditions, fault_modes
FROM (
    SELECT split_name, dataset, count(*) AS n_delivered,
        count(DISTINCT (engine_id, time_cycles)) AS n_rows, count(DISTINCT engine_id) AS n_engines
    FROM delivered
    GROUP BY ALL
)
JOIN (
    SELECT split_name, dataset,
        (count(DISTINCT column_no) FILTER (column_no <= 3 AND raw IS NOT NULL))::INT AS n_settings,
        (count(DISTINCT column_no) FILTER (column_no > 3 AND raw IS NOT NULL))::INT AS n_sensors
    FROM cells
    GROUP BY ALL
) USING (split_name, dataset)
LEFT JOIN dataset_catalog USING (dataset)
