-- The states with at least half a percent of the valid requests.
-- uses: validate_requests
SELECT period, seconds_remaining, home_score, away_score, scoring_play, count(*) AS requests
FROM validate_requests
WHERE valid
GROUP BY ALL
HAVING count(*) >= 0.005 * (SELECT count(*) FROM validate_requests WHERE valid)
