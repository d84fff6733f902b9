-- The prediction table after merging the delivered scores of known plays.
SELECT * EXCLUDE (batch_id)
FROM (
    FROM model_predictions
    UNION ALL BY NAME
    FROM prediction_batches SEMI JOIN play_by_play USING (game_id, play_id)
)
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, model_path
    ORDER BY batch_id IS NULL, scored_at DESC, batch_id DESC
) = 1
