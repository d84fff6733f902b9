-- The unquoted fields of every archived CSV record other than a header; empty ones are null.
SELECT *
FROM (
    SELECT line_id, file_name, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS f
    FROM snapshot_lines
)
WHERE f[1] IS DISTINCT FROM 'game_id'
