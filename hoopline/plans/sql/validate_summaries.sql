-- The verdict on every distinct summary response.
-- uses: current_summaries
SELECT fetch_id, event_id, fetched_at, copies,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status != 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', coalesce(json_array_length(doc, '$.plays'), 0), NULL)::BIGINT AS plays,
       fetch_id IN (SELECT fetch_id FROM current_summaries) AS is_current
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc, count(*) AS copies FROM summary_docs GROUP BY ALL)
