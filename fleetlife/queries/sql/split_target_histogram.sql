WITH
points AS (SELECT dataset, split_name, target::DOUBLE AS x FROM targets),
bounds AS (
    SELECT dataset, split_name, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM points
    GROUP BY dataset, split_name
),
hits AS (
    SELECT dataset, split_name, least(29, floor(30 * (x - lo) / (hi - lo))) AS bin_no, count(*) AS n
    FROM points JOIN bounds USING (dataset, split_name)
    GROUP BY ALL
)
SELECT dataset, split_name, bin_no::INT AS bin_no, lo + (hi - lo) * bin_no / 30 AS bin_lo,
    lo + (hi - lo) * (bin_no + 1) / 30 AS bin_hi, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(30)) AS bin_no FROM bounds)
LEFT JOIN hits USING (dataset, split_name, bin_no)
