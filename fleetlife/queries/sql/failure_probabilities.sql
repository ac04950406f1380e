SELECT plans.dataset, engine_id, horizon_cycles, plans.age,
    1 - coalesce(product(1 - n_failed / n_at_risk), 1) AS p_failure
FROM (SELECT *, unnest([50, 100, 150]) AS horizon_cycles FROM engines WHERE NOT has_failed) AS plans
LEFT JOIN life_table
    ON life_table.dataset = plans.dataset AND life_table.age - plans.age BETWEEN 1 AND horizon_cycles
GROUP BY ALL
