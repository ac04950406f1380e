SELECT dataset, engine_id, time_cycles, sensor, x AS reading,
    coalesce(lag(latest, 1) OVER series, earliest) AS lag_1,
    coalesce(lag(latest, 3) OVER series, earliest) AS lag_3,
    coalesce(lag(latest, 5) OVER series, earliest) AS lag_5
FROM (
    SELECT *, arg_max(x, time_cycles) OVER (whole ORDER BY time_cycles) AS latest,
        arg_min(x, time_cycles) OVER whole AS earliest
    FROM readings
    WINDOW whole AS (PARTITION BY dataset, engine_id, sensor)
)
WINDOW series AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles)
