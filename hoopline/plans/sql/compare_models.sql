-- Every two models on their common plays.
-- uses: judged_predictions
SELECT a.model_path AS model_a, b.model_path AS model_b, count(*) AS plays,
       count(DISTINCT game_id) AS games, avg((a.p - a.home_win) ** 2) AS brier_a,
       avg((b.p - b.home_win) ** 2) AS brier_b, avg(abs(a.p - b.p)) AS mean_abs_difference,
       count(*) FILTER ((a.p > 0.5) != (b.p > 0.5)) AS opposite_calls
FROM judged_predictions a JOIN judged_predictions b USING (game_id, play_id)
WHERE a.model_path < b.model_path
GROUP BY ALL
