WITH errors AS (
    SELECT model, if(actual = 0, 'false_positive', 'false_negative') AS error_kind, item_id, score
    FROM ${binary_predictions}
    WHERE task = 'failure' AND (score >= 0.5) != (actual = 1)
),
examples AS (
    SELECT
        model,
        error_kind,
        row_number() OVER (kind ORDER BY item_id)::INT AS example_no,
        item_id,
        score,
        count(*) OVER kind AS n_errors,
        avg(score) OVER kind AS mean_score,
        max(score) OVER kind AS max_score
    FROM errors
    WINDOW kind AS (PARTITION BY model, error_kind)
    QUALIFY example_no <= 8
)
SELECT examples.*, machine_type, air_temp_k, process_temp_k, speed_rpm, torque_nm, tool_wear_min
FROM examples
LEFT JOIN ${finite_readings} ON udi = item_id
