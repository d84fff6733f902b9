-- All games with their results, newest first.
-- uses: game_stats
SELECT game_id, row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS position,
       game_date, short_name, status, away_team_abbrev, away_score_final, home_team_abbrev,
       home_score_final, abs_final_margin, total_score, win_probability_swing, lead_changes,
       final_home_win_probability
FROM game_stats
