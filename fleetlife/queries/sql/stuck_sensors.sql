WITH frames AS (
    SELECT *, count(x) OVER frame = 10 AND min(x) OVER frame = max(x) OVER frame AS is_frozen
    FROM cells
    WHERE column_no > 3
    WINDOW frame AS (
        PARTITION BY split_name, dataset, engine_id, column_name ORDER BY time_cycles ROWS 9 PRECEDING
    )
), engines AS (
    SELECT split_name, dataset, engine_id, column_name AS sensor,
        count(*) FILTER (is_frozen) AS n_frozen,
        min(time_cycles) FILTER (is_frozen) AS first_frozen,
        max(time_cycles) FILTER (is_frozen) AS last_frozen,
        count(*) AS n_rows
    FROM frames
    GROUP BY ALL
)
SELECT * EXCLUDE (n_rows), sum(n_frozen) OVER fleet / sum(n_rows) OVER fleet AS frozen_share,
    avg((n_frozen > 0)::INT) OVER fleet > 0.5 AS steady_by_nature
FROM engines
WINDOW fleet AS (PARTITION BY split_name, dataset, sensor)
QUALIFY n_frozen > 0
