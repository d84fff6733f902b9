-- The teams and months with their games.
SELECT 'team' AS kind, label, row_number() OVER (ORDER BY label) AS position,
       count(DISTINCT game_id) AS games
FROM (SELECT game_id, unnest([home_team_abbrev, away_team_abbrev]) AS label FROM games)
WHERE label IS NOT NULL
GROUP BY label
UNION ALL
SELECT 'month', strftime(timezone('UTC', game_date), '%B %Y'),
       row_number() OVER (ORDER BY min(game_date)), count(*)
FROM games
WHERE game_date IS NOT NULL
GROUP BY 2
