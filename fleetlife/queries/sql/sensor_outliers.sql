SELECT dataset, engine_id, time_cycles, sensor, x AS reading,
    if(x < q1, 'low', 'high') AS side, if(x < q1, lower_fence, upper_fence) AS fence
FROM readings JOIN boxes USING (dataset, sensor)
WHERE x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
