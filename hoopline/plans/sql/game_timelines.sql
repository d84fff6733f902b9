-- The probability and margin series of every game.
-- uses: probable_plays
SELECT game_id, series, play_id, sequence_number,
       row_number() OVER (PARTITION BY game_id, series ORDER BY sequence_number, play_id) AS point,
       value
FROM (
    SELECT *, 'probability' AS series, home_win_probability AS value FROM probable_plays
    UNION ALL
    SELECT *, 'margin', score_margin FROM probable_plays
)
WHERE value IS NOT NULL
