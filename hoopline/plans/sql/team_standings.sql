-- Every team's record and rank.
-- uses: team_sides
SELECT team,
       row_number() OVER (ORDER BY win_pct DESC, avg_margin DESC NULLS LAST, team) AS position,
       * EXCLUDE (team)
FROM (
    SELECT team, count(*) AS games, count(*) FILTER (margin > 0) AS wins, games - wins AS losses,
           wins / games AS win_pct, avg(points_for) AS avg_points_for,
           avg(points_allowed) AS avg_points_allowed, avg(margin) AS avg_margin,
           count(*) FILTER (abs(margin) <= 5) AS close_games
    FROM team_sides
    GROUP BY team
)
