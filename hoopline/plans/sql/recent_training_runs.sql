-- The ten latest training runs.
SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id) AS position,
       * EXCLUDE (run_id, model_path, metrics_json), model_path
FROM model_training_runs
QUALIFY position <= 10
