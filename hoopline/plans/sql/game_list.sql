-- All games, newest first.
SELECT game_id, game_date, short_name, status, home_team_abbrev, away_team_abbrev,
       row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS position
FROM games
