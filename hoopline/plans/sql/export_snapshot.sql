-- The exported plays, in which empty texts have become null.
-- uses: probable_plays
SELECT nullif(game_id, '') AS game_id, nullif(play_id, '') AS play_id, sequence_number, period,
       nullif(clock_display, '') AS clock_display,
       seconds_remaining, home_score, away_score, score_margin, home_win_probability,
       nullif(play_type_text, '') AS play_type_text, nullif(text, '') AS text
FROM probable_plays
