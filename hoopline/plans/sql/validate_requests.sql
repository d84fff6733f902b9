-- Every distinct request with the fields outside the service's bounds.
SELECT * EXCLUDE (violations), len(violations) = 0 AS valid, violations
FROM (
    SELECT DISTINCT request_id, period, seconds_remaining, home_score, away_score,
           coalesce(scoring_play, false) AS scoring_play,
           if(period BETWEEN 1 AND 8, [], ['period'])
               || if(seconds_remaining BETWEEN 0 AND 2880, [], ['seconds_remaining'])
               || if(home_score >= 0, [], ['home_score'])
               || if(away_score >= 0, [], ['away_score']) AS violations
    FROM prediction_requests
)
