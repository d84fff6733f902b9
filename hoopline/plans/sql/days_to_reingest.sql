-- The days that ledger entries cover, with the latest run of each.
SELECT board_date, count(*) OVER day AS runs,
       count(*) FILTER (status = 'success') OVER day AS successful_runs,
       count(*) FILTER (status = 'failed') OVER day AS failed_runs,
       run_id AS last_run_id, started_at AS last_started_at, status AS last_status,
       status != 'success' AS needs_rerun
FROM (
    SELECT DISTINCT run_id, started_at, status,
           TRY_CAST(regexp_extract(piece, '^\d{4}-\d\d-\d\d$') AS DATE) AS board_date
    FROM (SELECT *, unnest(string_split(source, ',')) AS piece FROM ingest_runs)
)
WHERE board_date IS NOT NULL
WINDOW day AS (PARTITION BY board_date)
QUALIFY row_number() OVER (PARTITION BY board_date ORDER BY started_at DESC, run_id) = 1
