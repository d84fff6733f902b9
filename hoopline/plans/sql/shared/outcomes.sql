-- Each game's last eligible play and the label it gives.
-- uses: eligible
SELECT game_id, play_id, home_score, away_score, (home_score > away_score)::INT AS home_win
FROM eligible
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) = 1
