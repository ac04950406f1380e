WITH
points AS (
    SELECT dataset, unnest(['rul', 'rul', 'rul_clipped']) AS label_name,
        unnest([50, 30, 30]) AS n_bins, unnest([rul, rul, least(rul, 125)])::DOUBLE AS x
    FROM failed
),
bounds AS (
    SELECT dataset, label_name, n_bins, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM points
    GROUP BY dataset, label_name, n_bins
),
hits AS (
    SELECT dataset, label_name, n_bins,
        least(n_bins - 1, floor(n_bins * (x - lo) / (hi - lo))) AS bin_no, count(*) AS n
    FROM points JOIN bounds USING (dataset, label_name, n_bins)
    GROUP BY ALL
)
SELECT dataset, label_name, n_bins, bin_no::INT AS bin_no,
    lo + (hi - lo) * bin_no / n_bins AS bin_lo, lo + (hi - lo) * (bin_no + 1) / n_bins AS bin_hi,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM bounds)
LEFT JOIN hits USING (dataset, label_name, n_bins, bin_no)
