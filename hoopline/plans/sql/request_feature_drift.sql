-- How each feature's distribution differs between training rows and requests.
-- uses: training_frame, request_features
WITH long_form AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (game_id, play_id, sequence_number, home_win))::DOUBLE,
               true AS trained
        FROM training_frame
        UNION ALL
        SELECT * EXCLUDE (request_id), false FROM request_features
    ) ON COLUMNS(* EXCLUDE (trained)) INTO NAME feature VALUE value
), placed AS (
    SELECT *, round(value, 9) AS x,
           count(*) FILTER (trained) OVER below / count(*) FILTER (trained) OVER whole
               - count(*) FILTER (NOT trained) OVER below / count(*) FILTER (NOT trained) OVER whole
               AS gap,
           min(x) FILTER (trained) OVER whole AS low, max(x) FILTER (trained) OVER whole AS high
    FROM long_form
    WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY round(value, 9))
)
SELECT feature, count(*) FILTER (trained) AS train_rows,
       count(*) FILTER (NOT trained) AS request_rows, avg(value) FILTER (trained) AS train_mean,
       avg(value) FILTER (NOT trained) AS request_mean, max(abs(gap)) AS ks_distance,
       avg((x < low OR x > high)::INT) FILTER (NOT trained) AS outside_share
FROM placed
GROUP BY feature
