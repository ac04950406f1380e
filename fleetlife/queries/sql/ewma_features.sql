-- Folds the whole past for every row, so it suits histories of a few thousand cycles at most.
SELECT dataset, engine_id, time_cycles, sensor,
    list_reduce(so_far, lambda average, y: average + (y - average) * 2 / 6) AS ewma_5,
    list_reduce(so_far, lambda average, y: average + (y - average) * 2 / 11) AS ewma_10,
    list_reduce(so_far, lambda average, y: average + (y - average) * 2 / 21) AS ewma_20
FROM (
    SELECT *, list(x) FILTER (x IS NOT NULL) OVER series AS so_far
    FROM readings
    WINDOW series AS (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles)
)
