SELECT dataset, time_cycles / (time_cycles + rul) AS cycle_norm, count(*) AS n_rows,
    avg(if(isfinite(COLUMNS('^sensor_\d+$')), COLUMNS('^sensor_\d+$'), NULL)) AS '\0'
FROM failed
WHERE time_cycles + rul <> 0
GROUP BY dataset, cycle_norm
