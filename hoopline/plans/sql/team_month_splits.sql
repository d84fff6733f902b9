-- Every team's record by month and side, with totals.
-- uses: team_sides
SELECT team, coalesce(m, 'all') AS month, coalesce(s, 'all') AS side, count(*) AS games,
       count(*) FILTER (margin > 0) AS wins, wins / games AS win_pct, avg(margin) AS avg_margin,
       count(*) FILTER (abs(margin) <= 5) AS close_games
FROM (
    SELECT team, margin, side AS s,
           coalesce(strftime(timezone('UTC', game_date), '%Y-%m'), 'unknown') AS m
    FROM team_sides
)
GROUP BY team, CUBE (m, s)
