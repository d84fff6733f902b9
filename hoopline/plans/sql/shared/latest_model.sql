-- The model that scored each game last.
SELECT game_id, model_path, scored_at AS last_scored_at
FROM model_predictions
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scored_at DESC, model_path) = 1
