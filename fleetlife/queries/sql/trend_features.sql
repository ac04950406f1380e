SELECT dataset, engine_id, time_cycles, sensor, coalesce(x - lag(x) OVER frame, 0) AS diff,
    if(count(x) OVER frame > 1, regr_slope(x, row_no) OVER frame, 0) AS slope_10
FROM readings
WINDOW frame AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles ROWS 9 PRECEDING)
