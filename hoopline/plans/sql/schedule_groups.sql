-- The connected groups of teams.
-- uses: team_sides
WITH RECURSIVE reach AS (
    SELECT team, team AS reached FROM team_sides
    UNION
    SELECT reach.team, links.opponent
    FROM reach JOIN (SELECT DISTINCT team, opponent FROM team_sides) links ON links.team = reached
    WHERE links.opponent IS NOT NULL
), members AS (
    SELECT team, min(reached) AS group_id FROM reach GROUP BY team
)
SELECT team, group_id, group_teams, group_games
FROM members JOIN (
    SELECT group_id, count(DISTINCT team) AS group_teams, count(DISTINCT game_id) AS group_games
    FROM members JOIN team_sides USING (team)
    GROUP BY group_id
) USING (group_id)
