SELECT dataset, model_name, split_name,
    (row_number() OVER (
        PARTITION BY dataset, model_name, split_name ORDER BY sum(penalty) DESC, engine_id
    ))::INT AS rank_no,
    engine_id, sum(penalty) AS score, count(*) AS n_rows, count(*) FILTER (e > 0) AS n_late,
    avg(abs(e)) AS mae
FROM errors
GROUP BY dataset, model_name, split_name, engine_id
QUALIFY rank_no <= 10
