SELECT dataset, engine_id, time_cycles, truth_rul + age - time_cycles AS rul,
    if(rul > 125, 125, rul) AS rul_clipped
FROM running
JOIN (FROM engines WHERE NOT has_failed) USING (dataset, engine_id)
LEFT JOIN truth USING (dataset, position_no)
