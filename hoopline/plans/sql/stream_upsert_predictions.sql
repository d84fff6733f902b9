-- The merged prediction table per game and model.
-- uses: upsert_predictions
SELECT game_id, model_path, count(*) AS predictions, avg(home_win_probability) AS mean_probability,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM upsert_predictions
GROUP BY ALL
