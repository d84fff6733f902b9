-- The features and label of every eligible play with a period.
-- uses: play_features, outcomes
SELECT f.game_id, f.play_id, sequence_number, f.* EXCLUDE (game_id, play_id), home_win
FROM play_features f
JOIN play_by_play USING (game_id, play_id)
JOIN outcomes USING (game_id)
WHERE f.period IS NOT NULL
