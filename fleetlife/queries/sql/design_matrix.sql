SELECT dataset, engine_id, time_cycles, split_name, target, coalesce(vector, []) AS features
FROM targets
LEFT JOIN (
    SELECT dataset, engine_id, time_cycles, list(scaled ORDER BY column_no) AS vector
    FROM feature_cells
    GROUP BY ALL
) USING (dataset, engine_id, time_cycles)
