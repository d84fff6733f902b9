-- What loading each event named in a request changes.
-- uses: current_summaries, normalize_games, flat_plays
WITH counts AS (
    SELECT fetch_id,
           count(DISTINCT play_id) FILTER (raw_json IS NULL) AS inserted,
           count(DISTINCT play_id) FILTER (raw_json IS NOT NULL) AS replaced
    FROM flat_plays LEFT JOIN play_by_play USING (game_id, play_id)
    GROUP BY ALL
)
SELECT event_id,
       CASE WHEN fetch_id IS NOT NULL THEN 'loaded'
            WHEN event_id IN (SELECT event_id FROM summary_docs) THEN 'unusable'
            ELSE 'missing' END AS outcome,
       fetch_id, game_id, game_id NOT IN (SELECT game_id FROM games) AS new_game,
       coalesce(plays_read, 0) AS plays_read, coalesce(inserted, 0) AS plays_inserted,
       coalesce(replaced, 0) AS plays_replaced
FROM (SELECT DISTINCT unnest(event_ids) AS event_id FROM ingest_requests)
LEFT JOIN current_summaries USING (event_id)
LEFT JOIN normalize_games USING (fetch_id)
LEFT JOIN counts USING (fetch_id)
WHERE event_id IS NOT NULL
