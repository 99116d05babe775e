WITH latest AS (
    SELECT run_id, step AS epoch, name, num_value
    FROM run_logs
    WHERE kind = 'metric' AND name IN ('loss', 'accuracy', 'val_loss', 'val_accuracy')
    QUALIFY row_number() OVER (PARTITION BY run_id, name, step ORDER BY logged_at DESC, entry_id DESC) = 1
        AND num_value IS NOT NULL
)
SELECT *
FROM latest
PIVOT (first(num_value) FOR name IN ('loss', 'accuracy', 'val_loss', 'val_accuracy'))
