-- The faults of each game's plays.
WITH drops AS (
    SELECT game_id, play_id, true AS dropped
    FROM play_by_play
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    WINDOW w AS (PARTITION BY game_id ORDER BY sequence_number, play_id)
    QUALIFY home_score < lag(home_score) OVER w OR away_score < lag(away_score) OVER w
)
SELECT game_id, count(*) AS plays,
       count(home_score::BIGINT + away_score + score_margin + seconds_remaining) AS eligible_plays,
       count(*) - count(home_score::BIGINT + away_score) AS missing_score,
       count(*) - count(score_margin) AS missing_margin,
       count(*) - count(seconds_remaining) AS missing_time,
       count(*) - count(period) AS missing_period,
       count(*) FILTER (score_margin != home_score::BIGINT - away_score) AS wrong_margin,
       count(*) - count(DISTINCT sequence_number) AS repeated_sequence,
       max(sequence_number)::BIGINT - min(sequence_number) + 1
           - count(DISTINCT sequence_number) AS sequence_gaps,
       count(dropped) AS score_drops
FROM play_by_play LEFT JOIN drops USING (game_id, play_id)
GROUP BY game_id
