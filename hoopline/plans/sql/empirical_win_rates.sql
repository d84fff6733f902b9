-- The share of home wins among the games that passed through each state.
-- uses: eligible, outcomes
SELECT floor(seconds_remaining / 60)::INT AS minutes_left, score_margin, count(*) AS plays,
       count(DISTINCT game_id) AS games, count(DISTINCT game_id) FILTER (home_win = 1) AS home_wins,
       home_wins / games AS home_win_rate
FROM eligible JOIN outcomes USING (game_id)
GROUP BY 1, 2
