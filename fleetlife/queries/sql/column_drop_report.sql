WITH
profile AS (
    SELECT dataset, column_name, column_no,
        CASE
            WHEN count(raw) = 0 THEN 'empty'
            WHEN count(x) < count(*) THEN 'invalid'
            WHEN column_no <= 3 OR count(*) = 1 THEN 'kept'
            WHEN min(x) = max(x) THEN 'constant'
            WHEN var_samp(x) < 0.001 THEN 'low_variance'
        END AS early_outcome,
        CASE WHEN count(x) = count(*) THEN var_samp(x) END AS sample_variance
    FROM cells
    WHERE split_name = 'train'
    GROUP BY dataset, column_name, column_no
),
remaining AS (
    FROM cells JOIN profile USING (dataset, column_name, column_no)
    WHERE split_name = 'train' AND early_outcome IS NULL
),
partners AS (
    SELECT dataset, later.column_name, earlier.column_name AS partner
    FROM remaining AS later JOIN remaining AS earlier USING (dataset, engine_id, time_cycles)
    WHERE earlier.column_no < later.column_no
    GROUP BY dataset, later.column_name, earlier.column_name, earlier.column_no
    HAVING abs(corr(later.x, earlier.x)) > 0.95
    QUALIFY row_number() OVER (PARTITION BY dataset, later.column_name ORDER BY earlier.column_no) = 1
)
SELECT dataset, column_name,
    coalesce(early_outcome, if(partner IS NULL, 'kept', 'correlated')) AS outcome,
    partner, sample_variance
FROM profile LEFT JOIN partners USING (dataset, column_name)
