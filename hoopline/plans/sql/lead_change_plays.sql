-- The plays whose margin has the opposite sign of the one before.
SELECT game_id, play_id,
       row_number() OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS change_number,
       sequence_number, period, clock_display, previous_margin, score_margin,
       if(score_margin > 0, 'Home', 'Away') AS new_leader
FROM (
    SELECT *, lag(score_margin)
        OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS previous_margin
    FROM play_by_play
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND score_margin IS NOT NULL
)
WHERE previous_margin::BIGINT * score_margin < 0
