SELECT dataset, feature, stddev_samp(scaled) AS std_value,
    coalesce(std_value < 0.01, false) AS low_spread,
    (count(*) OVER (PARTITION BY dataset))::INT AS n_features, count(*) AS n_train_rows,
    n_features / n_train_rows AS feature_ratio
FROM feature_cells
WHERE split_name = 'train'
GROUP BY dataset, feature
