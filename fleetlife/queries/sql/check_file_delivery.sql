SELECT *,
    CASE
        WHEN least(n_train_lines, n_test_lines, n_truth_lines) = 0 THEN 'missing_file'
        WHEN n_truth_lines <> n_test_engines THEN 'truth_mismatch'
        ELSE 'complete'
    END AS status
FROM (
    SELECT dataset,
        (SELECT count(*) FROM judged_lines WHERE file_name = 'train_' || dataset || '.txt')
            AS n_train_lines,
        (SELECT count(*) FROM judged_lines WHERE file_name = 'test_' || dataset || '.txt')
            AS n_test_lines,
        (SELECT count(*) FROM truth WHERE truth.dataset = expected.dataset) AS n_truth_lines,
        (
            SELECT count(DISTINCT try_cast(regexp_extract(line_text, '^([0-9]{1,18}) ', 1) AS BIGINT))
            FROM raw_lines
            WHERE file_name = 'test_' || dataset || '.txt'
        ) AS n_test_engines
    FROM dataset_catalog AS expected
    WHERE source_kind = 'files'
)
