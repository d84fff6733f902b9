-- Each model's area under the ROC curve, from the mid-ranks of its positive samples.
-- uses: judged_predictions
SELECT model_path, count(*) FILTER (home_win = 1) AS positives,
       count(*) FILTER (home_win = 0) AS negatives,
       (avg(mid_rank) FILTER (home_win = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_path ORDER BY p)
              + (count(*) OVER (PARTITION BY model_path, p) - 1) / 2 AS mid_rank
    FROM judged_predictions
)
GROUP BY model_path
