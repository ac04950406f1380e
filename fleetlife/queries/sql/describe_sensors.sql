SELECT dataset, sensor, n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    q1, q2, q3, max(x) AS max_value,
    CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x - q2) END AS skew
FROM readings JOIN boxes USING (dataset, sensor)
GROUP BY dataset, sensor, n, q1, q2, q3
