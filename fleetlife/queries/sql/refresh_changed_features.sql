WITH series AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM merged
    UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^sensor_')))
)
SELECT dataset, engine_id, time_cycles, sensor,
    avg(x) OVER (history ROWS 9 PRECEDING) AS mean_10,
    list_reduce(
        list(x) FILTER (x IS NOT NULL) OVER history, lambda average, y: average + (y - average) * 2 / 11
    ) AS ewma_10,
    count(message_id) OVER (PARTITION BY dataset, engine_id) > 0 AS refreshed
FROM series
WINDOW history AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles)
