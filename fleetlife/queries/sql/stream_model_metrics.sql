SELECT dataset, model_name, split_name, make_timestamp(epoch_us(scored_at))::DATE AS utc_day,
    count(*) AS n_rows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    1 - avg(e * e) / nullif(var_pop(actual), 0) AS r2, sum(penalty) AS score
FROM errors
GROUP BY ALL
