-- Each model's predictions and games, and the games for which it is the latest.
-- uses: latest_model
SELECT model_path, count(*) AS predictions, count(DISTINCT game_id) AS games,
       max(scored_at) AS last_scored_at,
       count(DISTINCT game_id) FILTER (latest_model.last_scored_at IS NOT NULL) AS latest_games
FROM model_predictions LEFT JOIN latest_model USING (game_id, model_path)
GROUP BY model_path
