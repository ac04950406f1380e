SELECT dataset, engine_id, time_cycles, sensor,
    x - coalesce(lag(latest, 5) OVER series, earliest) AS delta_5,
    x - coalesce(lag(latest, 15) OVER series, earliest) AS delta_15
FROM (
    SELECT *, arg_max(x, time_cycles) OVER (whole ORDER BY time_cycles) AS latest,
        arg_min(x, time_cycles) OVER whole AS earliest
    FROM readings
    WINDOW whole AS (PARTITION BY dataset, engine_id, sensor)
)
WINDOW series AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles)
