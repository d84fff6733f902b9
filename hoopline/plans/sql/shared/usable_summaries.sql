-- The distinct summaries that are JSON objects delivered with status 200.
SELECT *
FROM (
    SELECT DISTINCT fetch_id, event_id, fetched_at, TRY_CAST(body AS JSON) AS doc
    FROM summary_docs
    WHERE http_status = 200
)
WHERE json_type(doc) = 'OBJECT'
