-- The plays per shape of clock, and how many of them it keeps from the model or contradicts.
SELECT coalesce(regexp_replace(regexp_replace(clock_display, '\d+', '9', 'g'), '\pL+', 'a', 'g'),
                'none') AS clock_format,
       count(*) AS plays, count(*) - count(shown) AS unreadable,
       count(*) FILTER (shown IS NULL AND seconds_remaining IS NULL) AS lost_plays,
       count(*) FILTER (shown IS NULL AND seconds_remaining IS NULL AND scoring_play)
           AS lost_scoring_plays,
       count(seconds) FILTER (seconds IS DISTINCT FROM seconds_remaining) AS outdated
FROM (
    SELECT *,
           regexp_extract(clock_display, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', ['m', 's']) AS part,
           60 * TRY_CAST(part['m'] AS BIGINT) + TRY_CAST(part['s'] AS BIGINT) AS shown,
           if(period IS NULL OR shown IS NULL, NULL,
              greatest(4 - period::BIGINT, 0) * 720 + greatest(shown, 0)) AS seconds
    FROM play_by_play
)
GROUP BY 1
