-- The games whose winner trailed at some point.
-- uses: final_plays, probable_plays
SELECT game_id, winner, deficit AS largest_deficit, play_id AS deficit_play_id,
       min(chance) OVER (PARTITION BY game_id) AS lowest_win_probability
FROM (
    SELECT game_id, p.play_id, p.sequence_number,
           if(f.home_score > f.away_score, 'Home', 'Away') AS winner,
           if(winner = 'Home', p.away_score - p.home_score, p.home_score - p.away_score) AS deficit,
           if(winner = 'Home', home_win_probability, 1 - home_win_probability) AS chance
    FROM probable_plays p JOIN final_plays f USING (game_id)
    WHERE f.home_score != f.away_score
)
QUALIFY deficit > 0 AND row_number() OVER (
    PARTITION BY game_id ORDER BY deficit DESC NULLS LAST, sequence_number, play_id
) = 1
