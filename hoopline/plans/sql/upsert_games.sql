-- The games table after merging all usable summaries.
-- uses: usable_summaries, normalize_games
SELECT * EXCLUDE (fetch_id)
FROM (
    FROM games
    UNION ALL BY NAME
    SELECT normalize_games.*, fetched_at AS updated_at
    FROM normalize_games JOIN usable_summaries USING (fetch_id)
)
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY fetch_id IS NULL, updated_at DESC, fetch_id DESC
) = 1
