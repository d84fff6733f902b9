-- Every play in order with its probability.
-- uses: probable_plays
SELECT game_id, play_id,
       row_number() OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS position,
       sequence_number, period, clock_display, home_score, away_score, score_margin, model_path,
       home_win_probability, play_type_text, text
FROM probable_plays
