SELECT dataset, count(*) AS n_rows, count(*) FILTER (rul > 125) AS n_clipped,
    n_clipped / n_rows AS share_clipped,
    count(DISTINCT engine_id) FILTER (rul > 125) AS n_engines_clipped
FROM failed
GROUP BY dataset
