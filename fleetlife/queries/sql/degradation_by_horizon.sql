SELECT dataset, sensor, horizon, count(*) AS n_rows,
    avg(level) AS mean_level, avg(slope) AS mean_slope
FROM (
    SELECT *, avg(x) OVER frame AS level,
        if(count(x) OVER frame > 1, regr_slope(x, row_no) OVER frame, 0) AS slope
    FROM readings
    WINDOW frame AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles ROWS 9 PRECEDING)
)
JOIN horizons ON least(rul, 125) BETWEEN nearest AND furthest
WHERE level IS NOT NULL
GROUP BY ALL
