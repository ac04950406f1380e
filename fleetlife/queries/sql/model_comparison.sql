SELECT * EXCLUDE (split_name),
    row_number() OVER (
        PARTITION BY dataset
        ORDER BY
            rmse,
            list_position(
                ['linear_regression', 'ridge', 'lasso', 'random_forest', 'gradient_boosting'],
                model_name
            ) NULLS LAST,
            model_name
    ) = 1 AS is_best
FROM run_metrics
WHERE split_name = 'validation'
