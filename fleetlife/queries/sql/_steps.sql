-- Steps that several definitions share. Unused ones are never evaluated.
-- NaN is recognised by its text, because isnan() can miss it in columns read from Parquet.
WITH
delivered AS (
    SELECT 'train' AS split_name, * FROM train_cycles
    UNION ALL BY NAME
    SELECT 'test' AS split_name, * FROM test_cycles
),
cycles AS (
    SELECT DISTINCT ON (split_name, dataset, engine_id, time_cycles)
        split_name, dataset, engine_id, time_cycles,
        if(COLUMNS('.+_\d+')::VARCHAR LIKE '%nan', NULL, COLUMNS('.+_\d+')) AS '\0'
    FROM delivered
),
failed AS (
    SELECT * EXCLUDE (split_name),
        max(time_cycles) OVER (PARTITION BY dataset, engine_id) - time_cycles AS rul
    FROM cycles
    WHERE split_name = 'train'
),
running AS (SELECT * EXCLUDE (split_name) FROM cycles WHERE split_name = 'test'),

-- One row per cycle and reading. x is null unless the reading is valid.
cells AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS x,
        regexp_extract(column_name, '\d+')::INT + if(column_name LIKE 'sensor%', 3, 0) AS column_no
    FROM cycles
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^(operational_setting|sensor)_')))
),
readings AS (
    SELECT dataset, engine_id, time_cycles, rul, sensor, CASE WHEN isfinite(raw) THEN raw END AS x,
        row_number() OVER (PARTITION BY dataset, engine_id, sensor ORDER BY time_cycles) AS row_no
    FROM failed
    UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^sensor_')))
),
ranges AS (SELECT dataset, sensor, min(x) AS lo, max(x) AS hi FROM readings GROUP BY ALL),
scaled_cells AS (
    SELECT cells.*,
        if(column_no <= 3, raw, (x - lo) / if(hi = lo, 1, hi - lo)) AS scaled
    FROM cells
    LEFT JOIN ranges ON ranges.dataset = cells.dataset AND sensor = column_name
),
scaled_cycles AS (
    FROM (SELECT split_name, dataset, engine_id, time_cycles, column_name, scaled FROM scaled_cells)
    PIVOT (first(scaled) FOR column_name IN (
        operational_setting_1, operational_setting_2, operational_setting_3,
        sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7,
        sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14,
        sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21
    ))
),
boxes AS (
    SELECT dataset, sensor, count(x) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM readings
    GROUP BY dataset, sensor
),
horizons(horizon, nearest, furthest) AS (
    VALUES ('0-50', 1, 50), ('50-100', 51, 100), ('100-150', 101, 150)
),

-- Engines, their survival and their splits.
engines AS (
    SELECT split_name = 'train' AS has_failed, dataset, engine_id,
        max(time_cycles) AS age, count(*) AS n_cycles,
        row_number() OVER (PARTITION BY split_name, dataset ORDER BY engine_id) AS position_no
    FROM cycles
    GROUP BY split_name, dataset, engine_id
),
life_table AS (
    SELECT dataset, age,
        (sum(count(*)) OVER (PARTITION BY dataset ORDER BY age DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (has_failed) AS n_failed, count(*) FILTER (NOT has_failed) AS n_censored
    FROM engines
    GROUP BY dataset, age
),
splits AS (
    SELECT dataset, engine_id,
        row_number() OVER (fleet ORDER BY md5('42:' || engine_id), engine_id) AS shuffle_no,
        CASE
            WHEN shuffle_no <= floor(0.7::DOUBLE * count(*) OVER fleet) THEN 'train'
            WHEN shuffle_no <= floor(0.85::DOUBLE * count(*) OVER fleet) THEN 'validation'
            ELSE 'test'
        END AS split_name
    FROM engines
    WHERE has_failed
    WINDOW fleet AS (PARTITION BY dataset)
),
targets AS (
    SELECT dataset, engine_id, time_cycles, split_name, rul, least(rul, 125) AS target
    FROM failed JOIN splits USING (dataset, engine_id)
),
feature_cells AS (
    SELECT targets.*, column_name AS feature, column_no, scaled
    FROM scaled_cells JOIN targets USING (dataset, engine_id, time_cycles)
    WHERE scaled_cells.split_name = 'train'
    QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY dataset, column_name)
),

-- The scoring log.
errors AS (
    SELECT DISTINCT ON (prediction_id) log.*, predicted - actual AS e,
        exp(if(e < 0, -e / 13, e / 10)) - 1 AS penalty, horizon
    FROM model_predictions AS log
    LEFT JOIN horizons ON actual BETWEEN nearest AND furthest
    WHERE actual IS NOT NULL AND isfinite(predicted) AND predicted::VARCHAR NOT LIKE '%nan'
),
run_metrics AS (
    SELECT dataset, model_name, split_name, count(*) AS n_rows, avg(abs(e)) AS mae,
        sqrt(avg(e * e)) AS rmse, 1 - avg(e * e) / nullif(var_pop(actual), 0) AS r2,
        sum(penalty) AS score
    FROM errors
    GROUP BY ALL
),

-- Raw files.
truth AS (
    SELECT file_name[5:-5] AS dataset,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position_no,
        try_cast(
            regexp_extract(line_text, '^[[:space:]]*([0-9]{1,18})[[:space:]]*$', 1) AS BIGINT
        ) AS truth_rul
    FROM rul_lines
    WHERE regexp_full_match(file_name, 'RUL_.+\.txt') AND regexp_matches(line_text, '[^[:space:]]')
),
judged_lines AS (
    SELECT *, string_split(regexp_replace(line_text, '[[:space:]]+$', ''), ' ') AS fields,
        CASE
            WHEN NOT regexp_full_match(file_name, '(train|test)_.+\.txt') THEN 'unknown_file'
            WHEN len(fields) > 26 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(concat(fields[1], ' ', fields[2]), '[0-9]{1,18} [0-9]{1,18}')
                THEN 'bad_key'
            WHEN list_bool_or([
                NOT regexp_full_match(f, '|NaN|-?inf|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                FOR f IN fields[3:]
            ]) THEN 'bad_reading'
        END AS reason
    FROM raw_lines
    WHERE regexp_matches(line_text, '[^[:space:]]')
),
parsed_lines AS (
    SELECT split_part(file_name, '_', 1) AS split_name,
        regexp_extract(file_name, '_(.+)\.txt', 1) AS dataset,
        fields[1]::BIGINT AS engine_id, fields[2]::BIGINT AS time_cycles, line_no,
        x[1] AS operational_setting_1, x[2] AS operational_setting_2, x[3] AS operational_setting_3,
        x[4] AS sensor_1, x[5] AS sensor_2, x[6] AS sensor_3, x[7] AS sensor_4, x[8] AS sensor_5,
        x[9] AS sensor_6, x[10] AS sensor_7, x[11] AS sensor_8, x[12] AS sensor_9,
        x[13] AS sensor_10, x[14] AS sensor_11, x[15] AS sensor_12, x[16] AS sensor_13,
        x[17] AS sensor_14, x[18] AS sensor_15, x[19] AS sensor_16, x[20] AS sensor_17,
        x[21] AS sensor_18, x[22] AS sensor_19, x[23] AS sensor_20, x[24] AS sensor_21
    FROM (
        SELECT *, [nullif(try_cast(f AS DOUBLE), 'NaN'::DOUBLE) FOR f IN fields[3:]] AS x
        FROM judged_lines
        WHERE reason IS NULL
    )
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, engine_id, time_cycles)
),

-- The feed, and the current message of every cycle.
messages AS (
    SELECT DISTINCT ON (message_id)
        dataset, engine_id, time_cycles, message_id, received_at, recorded_at,
        if(COLUMNS('.+_\d+')::VARCHAR LIKE '%nan', NULL, COLUMNS('.+_\d+')) AS '\0'
    FROM cycle_feed
),
winners AS (
    SELECT DISTINCT ON (dataset, engine_id, time_cycles) *
    FROM messages
    WHERE engine_id IS NOT NULL AND time_cycles IS NOT NULL
    ORDER BY received_at DESC, message_id DESC
),
merged AS (
    SELECT running.*, NULL::BIGINT AS message_id, 'untouched' AS change_kind
    FROM running ANTI JOIN winners USING (dataset, engine_id, time_cycles)
    UNION ALL BY NAME
    SELECT winners.* EXCLUDE (received_at, recorded_at),
        if(running.engine_id IS NULL, 'inserted', 'updated') AS change_kind
    FROM winners LEFT JOIN running USING (dataset, engine_id, time_cycles)
)
