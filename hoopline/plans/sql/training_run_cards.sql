-- The display texts of every training run.
SELECT run_id, model_path,
       format('{:,}', train_rows) AS train_rows_text,
       format('{:,}', train_games) AS train_games_text,
       format('{:,}', test_rows) AS test_rows_text,
       format('{:,}', test_games) AS test_games_text,
       printf('%.3f', roc_auc) AS roc_auc_text, printf('%.3f', log_loss) AS log_loss_text,
       printf('%.3f', brier_score) AS brier_score_text,
       printf('%.1f%%', calibration_accuracy * 100) AS calibration_text
FROM model_training_runs
