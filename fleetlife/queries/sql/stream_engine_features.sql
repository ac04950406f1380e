WITH series AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x,
        row_number() OVER (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles DESC) AS back
    FROM winners
    UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^sensor_')))
)
SELECT dataset, engine_id, sensor, max(time_cycles) AS last_cycle, count(*) AS n_cycles,
    avg(recent) AS mean_10, min(recent) AS min_10, max(recent) AS max_10,
    coalesce(stddev_samp(recent), 0) AS std_10,
    if(count(recent) > 1, regr_slope(recent, -back), 0) AS slope_10,
    list_reduce(
        list(x ORDER BY time_cycles) FILTER (x IS NOT NULL),
        lambda average, y: average + (y - average) * 2 / 11
    ) AS ewma_10
FROM (SELECT *, CASE WHEN back <= 10 THEN x END AS recent FROM series)
GROUP BY dataset, engine_id, sensor
