SELECT dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY engine_id, time_cycles))::INT AS row_no,
    * EXCLUDE (dataset, rul)
FROM failed
QUALIFY row_no <= 5
