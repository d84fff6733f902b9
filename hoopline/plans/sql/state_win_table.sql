-- Win probabilities by step and margin, worked backwards from the end.
-- uses: eligible
WITH RECURSIVE states AS (
    SELECT game_id, step::INT AS step, greatest(-20, least(20, coalesce(
        last(score_margin ORDER BY sequence_number, play_id)
            FILTER (seconds_remaining >= 240 * step), 0))) AS margin
    FROM (SELECT *, unnest(range(13)) AS step FROM eligible)
    GROUP BY ALL
), chances AS (
    SELECT step, margin, count(*) AS games, (margin > 0)::DOUBLE AS home_win_probability
    FROM states
    WHERE step = 0
    GROUP BY step, margin
    UNION ALL
    SELECT earlier.step, earlier.margin, count(*), avg(home_win_probability)
    FROM chances
    JOIN states later USING (step, margin)
    JOIN states earlier ON earlier.game_id = later.game_id AND earlier.step = later.step + 1
    GROUP BY earlier.step, earlier.margin
)
SELECT * FROM chances
