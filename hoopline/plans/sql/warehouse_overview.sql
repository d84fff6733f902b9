-- The size of games joined to their plays and predictions.
SELECT count(DISTINCT game_id) AS games, count(p.play_id) AS plays,
       count(DISTINCT (game_id, p.play_id)) FILTER (p.play_id IS NOT NULL) AS distinct_plays,
       count(model_path) AS predictions, max(p.updated_at) AS latest_play_update
FROM games
LEFT JOIN play_by_play p USING (game_id)
LEFT JOIN model_predictions USING (game_id, play_id)
