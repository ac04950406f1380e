SELECT dataset, engine_id, time_cycles, rul, least(rul, 125) AS rul_clipped, horizon,
    time_cycles / nullif(time_cycles + rul, 0) AS cycle_norm
FROM failed LEFT JOIN horizons ON least(rul, 125) BETWEEN nearest AND furthest
