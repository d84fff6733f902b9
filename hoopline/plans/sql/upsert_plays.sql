-- The play table, without raw JSON, after merging all usable summaries.
-- uses: usable_summaries, flat_plays
SELECT * EXCLUDE (fetch_id, raw_json)
FROM (
    FROM play_by_play
    UNION ALL BY NAME
    SELECT flat_plays.*, fetched_at AS updated_at
    FROM flat_plays JOIN usable_summaries USING (fetch_id)
)
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id
    ORDER BY fetch_id IS NULL, updated_at DESC, fetch_id DESC, sequence_number DESC
) = 1
