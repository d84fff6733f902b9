-- The predictions made within a day of their play's load.
SELECT game_id, play_id, model_path, updated_at, scored_at, home_win_probability,
       (epoch_us(scored_at) - epoch_us(updated_at)) / 1e6 AS lag_seconds
FROM play_by_play JOIN model_predictions USING (game_id, play_id)
WHERE lag_seconds BETWEEN 0 AND 86400
