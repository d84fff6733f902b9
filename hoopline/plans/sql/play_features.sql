-- The features of every eligible play.
-- uses: eligible
SELECT game_id, play_id, period, seconds_remaining, home_score, away_score, score_margin,
       abs(score_margin) AS abs_score_margin, home_score::BIGINT + away_score AS total_score,
       score_margin / (greatest(seconds_remaining, 1) / 60) AS score_margin_per_minute,
       (score_margin > 0)::INT AS is_home_leading, (score_margin = 0)::INT AS is_tied,
       (seconds_remaining <= 300)::INT AS is_late_game,
       coalesce(scoring_play, false)::INT AS is_scoring_play
FROM eligible
