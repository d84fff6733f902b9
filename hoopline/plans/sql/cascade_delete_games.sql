-- The rows per game that remain after deleting canceled games.
WITH doomed_games AS (
    SELECT game_id FROM games WHERE status = 'CANCELED'
), doomed_plays AS (
    SELECT game_id, play_id FROM play_by_play SEMI JOIN doomed_games USING (game_id)
)
SELECT game_id, count(*) FILTER (kind = 1) AS game_rows, count(*) FILTER (kind = 2) AS play_rows,
       count(*) FILTER (kind = 3) AS prediction_rows
FROM (
    SELECT game_id, 1 AS kind FROM games ANTI JOIN doomed_games USING (game_id)
    UNION ALL
    SELECT game_id, 2 FROM play_by_play ANTI JOIN doomed_games USING (game_id)
    UNION ALL
    SELECT game_id, 3 FROM model_predictions ANTI JOIN doomed_plays USING (game_id, play_id)
)
GROUP BY game_id
