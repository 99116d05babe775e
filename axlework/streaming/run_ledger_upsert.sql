SELECT run_id, kind, name, entry_id, experiment, step, text_value, num_value
FROM run_logs
QUALIFY row_number() OVER (
    PARTITION BY run_id, kind, name ORDER BY step DESC, logged_at DESC, entry_id DESC
) = 1
