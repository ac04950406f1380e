WITH
bounds AS (
    SELECT dataset, model_name, split_name, if(min(e) = max(e), 0.5, 0) AS margin,
        min(e) - margin AS lo, max(e) + margin AS hi
    FROM errors
    GROUP BY dataset, model_name, split_name
),
hits AS (
    SELECT dataset, model_name, split_name,
        least(49, floor(50 * (e - lo) / (hi - lo))) AS bin_no, count(*) AS n
    FROM errors JOIN bounds USING (dataset, model_name, split_name)
    GROUP BY ALL
)
SELECT dataset, model_name, split_name, bin_no::INT AS bin_no,
    lo + (hi - lo) * bin_no / 50 AS bin_lo, lo + (hi - lo) * (bin_no + 1) / 50 AS bin_hi,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin_no FROM bounds)
LEFT JOIN hits USING (dataset, model_name, split_name, bin_no)
