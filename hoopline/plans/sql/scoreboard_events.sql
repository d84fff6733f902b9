-- The events that usable scoreboards list for each day.
SELECT board_date, id ->> '$' AS event_id, count(DISTINCT fetch_id) AS documents,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM (
    SELECT *, unnest(json_extract(TRY_CAST(body AS JSON), '$.events[*].id')) AS id
    FROM scoreboard_docs
    WHERE http_status = 200
)
WHERE json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND (id ->> '$') != ''
GROUP BY ALL
