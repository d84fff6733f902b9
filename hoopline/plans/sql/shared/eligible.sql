-- The plays that have everything the model needs.
SELECT *
FROM play_by_play
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  AND score_margin IS NOT NULL AND seconds_remaining IS NOT NULL
