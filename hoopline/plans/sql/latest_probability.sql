-- Each game's latest model and the last play it scored.
-- uses: latest_model, probable_plays
SELECT game_id, models, latest_model.model_path, last_scored_at, play_id, sequence_number,
       home_win_probability
FROM latest_model
JOIN (
    SELECT game_id, count(DISTINCT model_path) AS models FROM model_predictions GROUP BY game_id
) USING (game_id)
LEFT JOIN (
    SELECT * FROM probable_plays
    WHERE home_win_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) = 1
) USING (game_id)
