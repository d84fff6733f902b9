-- The season's headline figures.
-- uses: game_stats, probable_plays, recent_training_runs
SELECT count(*) AS games,
       (SELECT count(home_win_probability) FROM probable_plays) AS scored_plays,
       avg(win_probability_swing) AS avg_swing,
       (SELECT calibration_accuracy FROM recent_training_runs WHERE position = 1)
           AS calibration_accuracy,
       (SELECT roc_auc FROM recent_training_runs WHERE position = 1) AS roc_auc
FROM game_stats
