-- The differences between each stored game's plays and its latest document.
-- uses: usable_summaries, normalize_games, flat_plays
WITH latest AS (
    SELECT game_id, fetch_id
    FROM normalize_games JOIN usable_summaries USING (fetch_id)
    WHERE game_id IN (SELECT game_id FROM play_by_play)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), sent AS (
    SELECT * EXCLUDE (fetch_id)
    FROM flat_plays JOIN latest USING (game_id, fetch_id)
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY sequence_number DESC) = 1
), compared AS (
    SELECT game_id, play_id,
           CASE WHEN w.sequence_number IS NULL THEN 'added'
                WHEN s.sequence_number IS NULL THEN 'withdrawn'
                ELSE 'changed' END AS change,
           list_sort([name FOR name IN [
               if(s.sequence_number IS DISTINCT FROM w.sequence_number, 'sequence_number', NULL),
               if(s.period IS DISTINCT FROM w.period, 'period', NULL),
               if(s.clock_display IS DISTINCT FROM w.clock_display, 'clock_display', NULL),
               if(s.seconds_remaining IS DISTINCT FROM w.seconds_remaining,
                  'seconds_remaining', NULL),
               if(s.home_score IS DISTINCT FROM w.home_score, 'home_score', NULL),
               if(s.away_score IS DISTINCT FROM w.away_score, 'away_score', NULL),
               if(s.score_margin IS DISTINCT FROM w.score_margin, 'score_margin', NULL),
               if(s.scoring_play IS DISTINCT FROM w.scoring_play, 'scoring_play', NULL),
               if(s.team_id IS DISTINCT FROM w.team_id, 'team_id', NULL),
               if(s.play_type_id IS DISTINCT FROM w.play_type_id, 'play_type_id', NULL),
               if(s.play_type_text IS DISTINCT FROM w.play_type_text, 'play_type_text', NULL),
               if(s.text IS DISTINCT FROM w.text, 'text', NULL)
           ] IF name IS NOT NULL]) AS differing
    FROM sent s FULL JOIN play_by_play w USING (game_id, play_id)
)
SELECT game_id, play_id, fetch_id, change, if(change = 'changed', differing, []) AS changed_columns
FROM compared JOIN latest USING (game_id)
WHERE len(differing) > 0
