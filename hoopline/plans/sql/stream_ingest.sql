-- Every game with its plays and score after all summaries are merged.
-- uses: upsert_games, upsert_plays
SELECT game_id, short_name, status, g.updated_at, count(play_id) AS plays,
       count(home_score::BIGINT + away_score + score_margin + seconds_remaining) AS eligible_plays,
       max(p.updated_at) AS latest_play_update,
       last(home_score ORDER BY sequence_number, play_id)
           FILTER (home_score IS NOT NULL AND away_score IS NOT NULL) AS home_score_final,
       last(away_score ORDER BY sequence_number, play_id)
           FILTER (home_score IS NOT NULL AND away_score IS NOT NULL) AS away_score_final
FROM upsert_games g LEFT JOIN upsert_plays p USING (game_id)
GROUP BY ALL
