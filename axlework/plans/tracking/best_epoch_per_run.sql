WITH latest AS (
    SELECT run_id, name, step, num_value AS v
    FROM run_logs
    WHERE kind = 'metric' AND name IN ('val_loss', 'val_accuracy')
    QUALIFY row_number() OVER (PARTITION BY run_id, name, step ORDER BY logged_at DESC, entry_id DESC) = 1
        AND v IS NOT NULL
),
-- Training is stale where none of the last five losses is below the best of those before them.
judged AS (
    SELECT
        *,
        min(v) OVER (curve ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= min(v) OVER (
            curve ROWS BETWEEN UNBOUNDED PRECEDING AND 5 PRECEDING
        ) AS stale
    FROM latest
    WINDOW curve AS (PARTITION BY run_id, name ORDER BY step)
)
SELECT
    run_id,
    count(DISTINCT step)::INT AS n_epochs,
    first(step ORDER BY v DESC, step) FILTER (name = 'val_accuracy') AS best_epoch,
    max(v) FILTER (name = 'val_accuracy') AS best_val_accuracy,
    min(v) FILTER (name = 'val_loss') AS min_val_loss,
    min(step) FILTER (name = 'val_loss' AND stale) AS stop_epoch
FROM judged
GROUP BY run_id
