SELECT dataset, engine_id, time_cycles, sensor, rul, x AS reading
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY dataset, sensor ORDER BY md5('42:' || engine_id || ':' || time_cycles)
) <= 2000
