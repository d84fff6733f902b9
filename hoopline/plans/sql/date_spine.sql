-- The days of each ingest request's range.
SELECT request_id, unnest(
    generate_series(start_date, coalesce(end_date, start_date), INTERVAL 1 DAY)
)::DATE AS board_date
FROM ingest_requests
