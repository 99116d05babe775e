WITH ledger AS ${run_ledger_upsert}
SELECT
    experiment,
    name AS metric,
    count(*) OVER contest AS n_runs,
    run_id,
    num_value AS best_value,
    model_type
FROM ledger
LEFT JOIN (
    SELECT run_id, text_value AS model_type
    FROM ledger
    WHERE kind = 'param' AND name = 'model_type'
) USING (run_id)
WHERE kind = 'metric' AND num_value IS NOT NULL AND run_id IN (
    SELECT run_id
    FROM ledger
    WHERE kind = 'status' AND name = 'status' AND text_value = 'FINISHED'
)
WINDOW contest AS (PARTITION BY experiment, name)
QUALIFY row_number() OVER (
    contest ORDER BY if(name IN ('mae', 'rmse', 'loss', 'val_loss'), num_value, -num_value), run_id
) = 1
