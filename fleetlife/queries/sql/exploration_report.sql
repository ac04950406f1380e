SELECT dataset, sensor, count(x) AS n_valid, count(*) - count(x) AS n_invalid,
    avg(x) AS mean_value, stddev_samp(x) AS std_value,
    nullif(corr(x, rul), 'NaN'::DOUBLE) AS rul_corr,
    CASE
        WHEN n_valid = 0 THEN 'empty'
        WHEN min(x) = max(x) THEN 'constant'
        WHEN round(rul_corr, 12) < 0 THEN 'rising'
        WHEN round(rul_corr, 12) > 0 THEN 'falling'
        ELSE 'none'
    END AS trend
FROM readings
GROUP BY dataset, sensor
