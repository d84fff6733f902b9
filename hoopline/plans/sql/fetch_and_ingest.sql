-- Each day after calling its scoreboard, and then the summary of each event, up to four times.
-- uses: scoreboard_events, validate_summaries, normalize_games, flat_plays
WITH board_calls AS (
    SELECT board_date, row_number() OVER (PARTITION BY board_date ORDER BY fetched_at, fetch_id) AS n,
           http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AS usable
    FROM (SELECT DISTINCT * FROM scoreboard_docs)
), days AS (
    SELECT board_date, min(n) FILTER (usable AND n <= 4) AS answered_at
    FROM (SELECT unnest(generate_series(min(board_date), max(board_date), INTERVAL 1 DAY))::DATE
                     AS board_date
          FROM scoreboard_docs)
    LEFT JOIN board_calls USING (board_date)
    GROUP BY board_date
), fetched AS (
    SELECT event_id, arg_min(fetch_id, n) AS fetch_id, arg_min(plays, n) AS plays
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, fetch_id) AS n
          FROM validate_summaries)
    WHERE verdict = 'ok' AND n <= 4
    GROUP BY event_id
), listed AS (
    SELECT board_date, event_id, fetch_id, plays
    FROM scoreboard_events JOIN days USING (board_date) LEFT JOIN fetched USING (event_id)
    WHERE answered_at IS NOT NULL
)
SELECT board_date, answered_at IS NOT NULL AS ok, coalesce(answered_at, 4)::INT AS attempts,
       count(event_id) AS listed_events, count(fetch_id) AS loaded_events,
       coalesce(sum(plays), 0)::BIGINT AS plays_read,
       if(bool_and(ok AND listed_events = loaded_events) OVER (), 'success', 'failed') AS run_status,
       (SELECT count(*) FROM (
            SELECT game_id FROM games
            UNION SELECT game_id FROM normalize_games JOIN listed USING (fetch_id))) AS stored_games,
       (SELECT count(*) FROM (
            SELECT game_id, play_id FROM play_by_play
            UNION SELECT game_id, play_id FROM flat_plays JOIN listed USING (fetch_id))) AS stored_plays
FROM days LEFT JOIN listed USING (board_date)
GROUP BY board_date, answered_at
