-- Every play with a probability, beside the probability before it.
-- uses: probable_plays
SELECT *, home_win_probability - probability_before AS change
FROM (
    SELECT *, lag(home_win_probability)
        OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS probability_before
    FROM probable_plays
    WHERE home_win_probability IS NOT NULL
)
