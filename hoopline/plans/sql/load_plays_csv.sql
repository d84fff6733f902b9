-- The archived play records, typed.
-- uses: snapshot_fields
SELECT line_id, f[1] AS game_id, whole[2] AS sequence_number, whole[3] AS period,
       f[4] AS clock_display, whole[5] AS seconds_remaining, whole[6] AS home_score,
       whole[7] AS away_score, whole[8] AS score_margin, numbers[9] AS home_win_probability,
       f[10] AS play_type_text, f[11] AS text
FROM (
    SELECT *,
           [TRY_CAST(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR field IN f] AS numbers,
           [if(number = floor(number), TRY_CAST(number AS INT), NULL)
            FOR number IN numbers] AS whole
    FROM snapshot_fields
    WHERE file_name = 'plays.csv'
)
