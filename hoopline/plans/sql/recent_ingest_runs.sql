-- The twenty latest ingest runs.
SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id) AS position, * EXCLUDE (run_id)
FROM ingest_runs
QUALIFY position <= 20
