-- Each model's Brier score, log loss and calibration accuracy.
-- uses: judged_predictions, calibration_bins
SELECT *
FROM (
    SELECT model_path, count(*) AS samples, count(DISTINCT game_id) AS games,
           avg((p - home_win) ** 2) AS brier_score,
           avg(-ln(greatest(if(home_win = 1, p, 1 - p), 1e-15))) AS log_loss
    FROM judged_predictions
    GROUP BY model_path
) JOIN (
    SELECT model_path, 1 - sum(samples * calibration_error) / sum(samples) AS calibration_accuracy
    FROM calibration_bins
    GROUP BY model_path
) USING (model_path)
