-- The games that the four saved filters keep.
-- uses: game_stats
SELECT filter_id, game_id,
       row_number() OVER (
           PARTITION BY filter_id ORDER BY game_date DESC NULLS LAST, game_id
       ) AS position,
       game_date, short_name, win_probability_swing
FROM game_stats JOIN (
    VALUES (1, 'ALDR', NULL, 0), (2, NULL, 'January 2025', 50), (3, NULL, NULL, 75),
           (4, 'ALDR', 'March 2025', 25)
) filters (filter_id, team, month, minimum)
  ON (team IS NULL OR team IN (home_team_abbrev, away_team_abbrev))
 AND (month IS NULL OR month = strftime(timezone('UTC', game_date), '%B %Y'))
 AND coalesce(win_probability_swing, 0) >= minimum / 100
