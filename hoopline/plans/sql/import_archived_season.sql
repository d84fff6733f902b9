-- Every game after importing the archived snapshot, with its rows and its refused play records.
-- uses: load_games_csv, load_plays_csv
WITH new_games AS (
    SELECT *
    FROM (FROM games UNION ALL BY NAME FROM load_games_csv WHERE game_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY line_id DESC NULLS LAST) = 1
), imported AS (
    SELECT *, game_id || '-' || sequence_number AS play_id
    FROM load_plays_csv SEMI JOIN load_games_csv USING (game_id)
    WHERE sequence_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, sequence_number ORDER BY line_id DESC) = 1
), new_plays AS (
    FROM imported UNION ALL BY NAME FROM play_by_play ANTI JOIN imported USING (game_id, play_id)
), new_predictions AS (
    SELECT game_id, play_id, model_path FROM model_predictions
    UNION
    SELECT game_id, play_id, 'snapshot' FROM imported WHERE home_win_probability BETWEEN 0 AND 1
)
SELECT game_id, game_date, short_name, status, line_id IS NOT NULL AS imported,
       (SELECT count(*) FROM new_plays WHERE game_id = game.game_id) AS plays,
       (SELECT count(*) FROM new_predictions WHERE game_id = game.game_id) AS predictions,
       (SELECT count(home_score::BIGINT + away_score + score_margin + seconds_remaining)
        FROM new_plays WHERE game_id = game.game_id) AS eligible_plays,
       (SELECT count(*) FROM load_plays_csv
        WHERE game_id = game.game_id AND (sequence_number IS NULL OR game.line_id IS NULL))
           AS rejected_plays
FROM new_games game
