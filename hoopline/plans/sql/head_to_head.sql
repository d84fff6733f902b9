-- The record of every pair of teams.
-- uses: team_sides
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (margin > 0) AS wins_a, count(*) FILTER (margin < 0) AS wins_b,
       count(*) FILTER (margin = 0) AS ties, avg(margin) AS avg_margin_a,
       max(game_date) AS last_meeting
FROM team_sides
WHERE margin IS NOT NULL AND team < opponent
GROUP BY ALL
