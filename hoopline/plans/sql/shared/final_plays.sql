-- Each game's last play that has both scores.
SELECT *
FROM play_by_play
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) = 1
