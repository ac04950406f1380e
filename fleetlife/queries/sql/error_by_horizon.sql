SELECT dataset, model_name, split_name, horizon, count(e) AS n_rows,
    avg(abs(e)) AS mean_abs_error, stddev_samp(abs(e)) AS std_abs_error
FROM (SELECT *, unnest(['0-50', '50-100', '100-150']) AS horizon FROM run_metrics)
LEFT JOIN errors USING (dataset, model_name, split_name, horizon)
GROUP BY ALL
