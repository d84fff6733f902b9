-- Every game after loading the current summary of each event on a scoreboard.
-- uses: scoreboard_events, current_summaries, normalize_games, flat_plays
WITH loads AS (
    SELECT * FROM current_summaries WHERE event_id IN (SELECT event_id FROM scoreboard_events)
), new_games AS (
    SELECT *
    FROM (FROM games UNION ALL BY NAME FROM normalize_games JOIN loads USING (fetch_id))
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY event_id DESC NULLS LAST) = 1
), new_plays AS (
    SELECT *
    FROM (FROM play_by_play UNION ALL BY NAME FROM flat_plays JOIN loads USING (fetch_id))
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id ORDER BY event_id DESC NULLS LAST, sequence_number DESC
    ) = 1
), counts AS (
    SELECT game_id, count(*) AS stored, count(event_id) AS written,
           count(home_score::BIGINT + away_score + score_margin + seconds_remaining) AS complete
    FROM new_plays
    GROUP BY game_id
)
SELECT game_id, game_date, short_name, status, event_id IS NOT NULL AS loaded,
       coalesce(stored, 0) AS plays, coalesce(written, 0) AS loaded_plays,
       coalesce(complete, 0) AS eligible_plays
FROM new_games LEFT JOIN counts USING (game_id)
