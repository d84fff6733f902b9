-- The game row of every usable summary.
-- uses: usable_summaries
WITH parts AS (
    SELECT fetch_id, event_id, json_extract(doc, '$.header') AS header,
           coalesce(json_extract(header, '$.competitions[0]'), header) AS event,
           json_extract(header, '$.competitions[0].competitors[*]') AS sides,
           [side FOR side IN sides IF (side ->> 'homeAway') = 'home'][1] AS home,
           [side FOR side IN sides IF (side ->> 'homeAway') = 'away'][1] AS away,
           coalesce(nullif(event ->> 'date', ''), header ->> 'date') AS date_text,
           nullif(away ->> '$.team.abbreviation', '') || ' @ '
               || nullif(home ->> '$.team.abbreviation', '') AS matchup
    FROM usable_summaries
)
SELECT fetch_id,
       if(coalesce(json_extract(event, '$.id')::VARCHAR, 'null') IN ('null', '""', '0'),
          event_id, event ->> 'id') AS game_id,
       -- With an offset in the pattern, strptime would roll February 30 over into March.
       if(TRY_CAST(date_text[:10] AS DATE) IS NULL, NULL,
          try_strptime(replace(date_text, 'Z', '+00:00'),
                       ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z'])) AS game_date,
       coalesce(nullif(header ->> 'name', ''), matchup) AS name,
       coalesce(nullif(header ->> 'shortName', ''), matchup) AS short_name,
       event ->> '$.status.type.name' AS status,
       home ->> '$.team.id' AS home_team_id,
       coalesce(nullif(home ->> '$.team.displayName', ''), home ->> '$.team.name')
           AS home_team_name,
       home ->> '$.team.abbreviation' AS home_team_abbrev,
       away ->> '$.team.id' AS away_team_id,
       coalesce(nullif(away ->> '$.team.displayName', ''), away ->> '$.team.name')
           AS away_team_name,
       away ->> '$.team.abbreviation' AS away_team_abbrev
FROM parts
