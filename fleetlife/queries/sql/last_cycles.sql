SELECT dataset, engine_id, time_cycles,
    (row_number() OVER (PARTITION BY dataset, engine_id ORDER BY time_cycles DESC))::INT AS recency,
    * EXCLUDE (dataset, engine_id, time_cycles, rul)
FROM failed
QUALIFY recency <= 100
