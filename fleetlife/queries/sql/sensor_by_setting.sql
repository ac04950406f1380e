SELECT dataset, column_name AS setting, sensor, settings.x + 0 AS setting_value, count(*) AS n_rows,
    avg(readings.x) AS mean_value, min(readings.x) AS min_value, max(readings.x) AS max_value
FROM (FROM cells WHERE split_name = 'train' AND column_no <= 3) AS settings
JOIN readings USING (dataset, engine_id, time_cycles)
WHERE settings.x IS NOT NULL AND readings.x IS NOT NULL
GROUP BY ALL
