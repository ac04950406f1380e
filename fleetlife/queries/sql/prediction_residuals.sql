SELECT prediction_id, dataset, model_name, split_name, engine_id, time_cycles, actual, predicted,
    e AS residual, abs(e) AS abs_residual, penalty, horizon
FROM errors
