WITH arrivals AS (
    SELECT dataset, make_timestamp(epoch_us(recorded_at))::DATE AS utc_day, sensor,
        CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (FROM messages WHERE recorded_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^sensor_')))
)
SELECT dataset, utc_day, sensor, count(x) AS n_valid, count(*) - count(x) AS n_invalid,
    avg(x) AS mean_value,
    CASE WHEN lo IS NOT NULL THEN count(*) FILTER (x < lo) END AS n_below,
    CASE WHEN hi IS NOT NULL THEN count(*) FILTER (x > hi) END AS n_above
FROM arrivals LEFT JOIN ranges USING (dataset, sensor)
GROUP BY dataset, utc_day, sensor, lo, hi
