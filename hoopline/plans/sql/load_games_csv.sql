-- The archived game records, typed.
-- uses: snapshot_fields
SELECT line_id, f[1] AS game_id,
       if(TRY_CAST(f[2][:10] AS DATE) IS NULL, NULL,
          try_strptime(f[2], '%Y-%m-%d %H:%M:%S%z')) AS game_date,
       f[3] AS short_name, f[4] AS status, f[5] AS home_team_abbrev, f[6] AS away_team_abbrev,
       timezone('UTC', game_date)::DATE AS game_day, strftime(game_day, '%B %Y') AS month
FROM snapshot_fields
WHERE file_name = 'games.csv'
