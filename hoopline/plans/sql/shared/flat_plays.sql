-- The play rows of every usable summary. Their raw JSON has no fixed spelling and is left out.
-- uses: usable_summaries, normalize_games
WITH elements AS (
    SELECT fetch_id, game_id, unnest(plays) AS play,
           generate_subscripts(plays, 1)::INT AS sequence_number
    FROM (SELECT fetch_id, json_extract(doc, '$.plays[*]') AS plays FROM usable_summaries)
    JOIN normalize_games USING (fetch_id)
), fields AS (
    SELECT *,
           [TRY_CAST(regexp_extract(value, '^\s*[+-]?\d+\s*$') AS INT) FOR value IN [
               coalesce(play ->> '$.period.number', play ->> 'period'),
               play ->> 'homeScore',
               play ->> 'awayScore'
           ]] AS numbers,
           if(json_type(play, '$.clock') = 'OBJECT',
              play ->> '$.clock.displayValue', play ->> 'clock') AS clock_display,
           regexp_extract(clock_display, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', ['m', 's'])
               AS clock,
           60 * TRY_CAST(clock['m'] AS INT) + TRY_CAST(clock['s'] AS INT) AS clock_seconds
    FROM elements
)
SELECT fetch_id, game_id,
       if(coalesce(json_extract(play, '$.id')::VARCHAR, 'null') IN ('null', '""', '0'),
          game_id || '-' || sequence_number, play ->> 'id') AS play_id,
       sequence_number, numbers[1] AS period, clock_display,
       if(numbers[1] IS NULL OR clock_seconds IS NULL, NULL,
          greatest(4 - numbers[1], 0) * 720 + greatest(clock_seconds, 0)) AS seconds_remaining,
       numbers[2] AS home_score, numbers[3] AS away_score, numbers[2] - numbers[3] AS score_margin,
       if(json_type(play, '$.scoringPlay') = 'BOOLEAN',
          (play ->> 'scoringPlay') = 'true', NULL) AS scoring_play,
       play ->> '$.team.id' AS team_id, play ->> '$.type.id' AS play_type_id,
       play ->> '$.type.text' AS play_type_text, play ->> 'text' AS text
FROM fields
