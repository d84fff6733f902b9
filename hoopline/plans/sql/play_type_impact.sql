-- The moves of the probability by type of play and phase.
-- uses: probability_moves
SELECT coalesce(p.play_type_text, 'unknown') AS play_type,
       CASE WHEN p.seconds_remaining <= 300 THEN 'late'
            WHEN p.seconds_remaining > 300 THEN 'early'
            ELSE 'unknown' END AS phase,
       count(*) AS plays, count(*) FILTER (p.scoring_play) AS scoring_plays, count(change) AS moves,
       avg(abs(change)) AS mean_move, max(abs(change)) AS max_move
FROM play_by_play p LEFT JOIN probability_moves USING (game_id, play_id)
GROUP BY ALL
