-- The standings of the archived season.
-- uses: load_games_csv, load_plays_csv
WITH results AS (
    SELECT home_team_abbrev, away_team_abbrev, home_score, away_score
    FROM load_games_csv LEFT JOIN (
        SELECT * FROM load_plays_csv
        WHERE home_score IS NOT NULL AND away_score IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id ORDER BY sequence_number DESC NULLS FIRST, line_id DESC
        ) = 1
    ) USING (game_id)
), records AS (
    SELECT team, count(*) AS games, count(*) FILTER (own > other) AS wins, games - wins AS losses,
           wins / games AS win_pct, avg(own) AS avg_points_for, avg(other) AS avg_points_allowed,
           avg(own - other) AS avg_margin, count(*) FILTER (abs(own - other) <= 5) AS close_games
    FROM (
        SELECT home_team_abbrev AS team, home_score AS own, away_score AS other FROM results
        UNION ALL
        SELECT away_team_abbrev, away_score, home_score FROM results
    )
    WHERE team IS NOT NULL
    GROUP BY team
)
SELECT team,
       row_number() OVER (ORDER BY win_pct DESC, avg_margin DESC NULLS LAST, team) AS position,
       * EXCLUDE (team)
FROM records
