-- Every team's games with its running record.
-- uses: team_sides
SELECT * EXCLUDE (margin), coalesce(margin > 0, false) AS won, row_number() OVER w AS game_number,
       count(*) FILTER (margin > 0) OVER w AS wins_so_far,
       avg(margin) OVER (w ROWS 9 PRECEDING) AS last10_margin
FROM team_sides
WINDOW w AS (PARTITION BY team ORDER BY game_date NULLS LAST, game_id, side)
