WITH
points AS (SELECT dataset, age::DOUBLE AS x FROM engines WHERE has_failed),
bounds AS (
    SELECT dataset, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM points
    GROUP BY dataset
),
hits AS (
    SELECT dataset, least(19, floor(20 * (x - lo) / (hi - lo))) AS bin_no, count(*) AS n
    FROM points JOIN bounds USING (dataset)
    GROUP BY ALL
)
SELECT dataset, bin_no::INT AS bin_no, lo + (hi - lo) * bin_no / 20 AS bin_lo,
    lo + (hi - lo) * (bin_no + 1) / 20 AS bin_hi, coalesce(n, 0) AS n_engines
FROM (SELECT *, unnest(range(20)) AS bin_no FROM bounds)
LEFT JOIN hits USING (dataset, bin_no)
