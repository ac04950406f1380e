SELECT dataset, a.sensor AS sensor_a, b.sensor AS sensor_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS pearson_r
FROM readings AS a JOIN readings AS b USING (dataset, engine_id, time_cycles)
GROUP BY ALL
