SELECT dataset, position_no, engine_id, age AS last_cycle, truth_rul,
    CASE
        WHEN engine_id IS NULL THEN 'no_engine'
        WHEN lines.position_no IS NULL THEN 'no_truth'
        WHEN truth_rul IS NULL THEN 'unreadable'
        ELSE 'matched'
    END AS status
FROM (FROM engines WHERE NOT has_failed)
FULL JOIN (FROM truth SEMI JOIN running USING (dataset)) AS lines USING (dataset, position_no)
