SELECT dataset, model_name,
    max(r2) FILTER (split_name = 'train') AS train_r2,
    max(r2) FILTER (split_name = 'validation') AS validation_r2,
    train_r2 - validation_r2 AS r2_gap, coalesce(r2_gap > 0.1, false) AS overfit
FROM run_metrics
WHERE split_name IN ('train', 'validation')
GROUP BY dataset, model_name
