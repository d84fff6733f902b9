-- The stored predictions of eligible plays, with their game's label.
-- uses: eligible, outcomes
SELECT game_id, eligible.play_id, model_path, scored_at, period, seconds_remaining,
       home_win_probability AS p, home_win
FROM model_predictions
JOIN eligible USING (game_id, play_id)
JOIN outcomes USING (game_id)
