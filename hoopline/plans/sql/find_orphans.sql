-- The rows that break a foreign key.
SELECT 'play_without_game' AS problem, game_id, play_id, '' AS model_path
FROM play_by_play ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'prediction_without_play', game_id, play_id, model_path
FROM model_predictions ANTI JOIN play_by_play USING (game_id, play_id)
