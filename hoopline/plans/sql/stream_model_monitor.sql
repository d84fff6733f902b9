-- Each model's accuracy per day of scoring.
-- uses: judged_predictions
SELECT model_path, timezone('UTC', scored_at)::DATE AS scored_day, count(*) AS samples,
       avg(p) AS predicted_probability, avg(home_win) AS observed_rate,
       avg((p - home_win) ** 2) AS brier_score
FROM judged_predictions
GROUP BY ALL
