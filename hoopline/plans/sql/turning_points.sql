-- Each game's three largest moves of the probability.
-- uses: probability_moves
SELECT game_id,
       row_number() OVER (
           PARTITION BY game_id ORDER BY abs(change) DESC, sequence_number, play_id
       ) AS position,
       play_id, sequence_number, play_type_text, probability_before,
       home_win_probability AS probability_after, change
FROM probability_moves
WHERE change IS NOT NULL
QUALIFY position <= 3
