-- Each event's latest usable summary.
-- uses: usable_summaries
SELECT event_id, fetch_id, coalesce(json_array_length(doc, '$.plays'), 0)::BIGINT AS plays_read
FROM usable_summaries
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
