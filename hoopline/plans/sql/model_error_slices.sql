-- Each model's errors by period, phase and month.
-- uses: judged_predictions
SELECT model_path, dimension, coalesce(value, 'unknown') AS slice, count(*) AS samples,
       avg(p) AS predicted_probability, avg(home_win) AS observed_rate,
       avg((p - home_win) ** 2) AS brier_score
FROM (
    SELECT model_path, p, home_win, unnest(['period', 'phase', 'month']) AS dimension,
           unnest([period::VARCHAR, if(seconds_remaining <= 300, 'late', 'early'),
                   strftime(timezone('UTC', game_date), '%Y-%m')]) AS value
    FROM judged_predictions LEFT JOIN games USING (game_id)
)
GROUP BY ALL
