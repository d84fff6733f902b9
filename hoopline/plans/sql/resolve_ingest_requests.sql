-- The events of each ingest request, falling back to those of the day it was made.
-- uses: date_spine, scoreboard_events
WITH asked AS (
    SELECT request_id, event_id, min(origin) AS origin
    FROM (
        SELECT request_id, unnest(event_ids) AS event_id, 'listed' AS origin FROM ingest_requests
        UNION ALL
        SELECT request_id, event_id, 'range'
        FROM date_spine JOIN scoreboard_events USING (board_date)
    )
    WHERE event_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY event_id) AS position
FROM (
    SELECT * FROM asked
    UNION ALL
    SELECT request_id, event_id, 'today'
    FROM ingest_requests JOIN scoreboard_events ON board_date = timezone('UTC', requested_at)::DATE
    WHERE request_id NOT IN (SELECT request_id FROM asked)
)
