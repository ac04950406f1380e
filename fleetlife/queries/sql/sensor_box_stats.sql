SELECT dataset, sensor, n, q1, q2, q3,
    min(x) FILTER (x >= lower_fence - 1e-9) AS whisker_lo,
    max(x) FILTER (x <= upper_fence + 1e-9) AS whisker_hi,
    count(*) FILTER (x < lower_fence - 1e-9) AS n_below,
    count(*) FILTER (x > upper_fence + 1e-9) AS n_above
FROM readings JOIN boxes USING (dataset, sensor)
WHERE n > 0
GROUP BY ALL
