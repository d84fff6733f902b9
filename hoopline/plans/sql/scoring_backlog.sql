-- The games with unscored or stale eligible plays.
-- uses: eligible, probable_plays
SELECT game_id, model_path, count(*) AS eligible_plays,
       count(*) - count(scored_at) AS unscored_plays,
       count(*) FILTER (scored_at < updated_at) AS stale_plays
FROM probable_plays SEMI JOIN eligible USING (game_id, play_id)
GROUP BY ALL
HAVING unscored_plays + stale_plays > 0
