SELECT dataset, engine_id, position_no AS engine_no, age AS lifetime, n_cycles
FROM engines
WHERE has_failed
