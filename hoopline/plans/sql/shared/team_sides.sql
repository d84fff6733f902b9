-- Every game from the side of each named team.
-- uses: final_plays
SELECT *, points_for::BIGINT - points_allowed AS margin
FROM (
    SELECT game_id, 'home' AS side, home_team_abbrev AS team, away_team_abbrev AS opponent,
           game_date, home_score AS points_for, away_score AS points_allowed
    FROM games LEFT JOIN final_plays USING (game_id)
    UNION ALL
    SELECT game_id, 'away', away_team_abbrev, home_team_abbrev, game_date, away_score, home_score
    FROM games LEFT JOIN final_plays USING (game_id)
)
WHERE team IS NOT NULL
