-- Every play with its game's latest model and that model's prediction, if any.
-- uses: latest_model
SELECT play_by_play.*, latest_model.model_path, home_win_probability, scored_at
FROM play_by_play
LEFT JOIN latest_model USING (game_id)
LEFT JOIN model_predictions USING (game_id, play_id, model_path)
