SELECT dataset, model_name, split_name, threshold, count(*) AS n_engines, count(lead) AS n_alerted,
    count(*) FILTER (lead IS NULL AND least_life <= threshold) AS n_missed,
    avg(lead) AS mean_lead, min(lead) AS min_lead
FROM (
    SELECT dataset, model_name, split_name, threshold, engine_id, min(actual) AS least_life,
        first(actual ORDER BY time_cycles, actual) FILTER (predicted <= threshold) AS lead
    FROM (SELECT *, unnest([10, 25, 50]) AS threshold FROM errors)
    GROUP BY ALL
)
GROUP BY dataset, model_name, split_name, threshold
