SELECT dataset, model_name, split_name, horizon, count(*) AS n, q1, q2, q3,
    min(e) FILTER (e >= lowest) AS whisker_lo, max(e) FILTER (e <= highest) AS whisker_hi,
    count(*) FILTER (e < lowest) AS n_below, count(*) FILTER (e > highest) AS n_above
FROM errors
JOIN (
    SELECT dataset, model_name, split_name, horizon,
        quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS q2, quantile_cont(e, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS lowest, q3 + 1.5 * (q3 - q1) + 1e-9 AS highest
    FROM errors
    GROUP BY dataset, model_name, split_name, horizon
) USING (dataset, model_name, split_name, horizon)
GROUP BY ALL
