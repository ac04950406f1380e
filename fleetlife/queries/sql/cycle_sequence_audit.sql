SELECT split_name, dataset, engine_id,
    min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle,
    count(DISTINCT time_cycles) AS n_cycles, count(*) - n_cycles AS n_repeats,
    sum(gap)::BIGINT AS n_lost, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(time_cycles - lag(time_cycles) OVER series - 1, 0) AS gap
    FROM delivered
    WINDOW series AS (PARTITION BY split_name, dataset, engine_id ORDER BY time_cycles)
)
GROUP BY split_name, dataset, engine_id
