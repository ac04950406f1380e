SELECT *, least(rul, 125) AS rul_clipped
FROM failed
QUALIFY engine_id = min(engine_id) OVER (PARTITION BY dataset)
