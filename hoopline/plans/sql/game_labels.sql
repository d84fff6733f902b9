-- Each game's label beside its winner.
-- uses: outcomes, final_plays
SELECT game_id, o.play_id AS label_play_id, o.home_score AS label_home_score,
       o.away_score AS label_away_score, home_win, f.home_score AS home_score_final,
       f.away_score AS away_score_final, if(f.home_score > f.away_score, 'Home', 'Away') AS winner,
       (home_win = 1) != (winner = 'Home') AS disagrees
FROM outcomes o JOIN final_plays f USING (game_id)
