-- The top-level members of the raw plays by JSON type.
SELECT field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                 WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                 ELSE lower(kind) END AS json_type,
       count(*) AS plays, count(DISTINCT game_id) AS games,
       count(*) / (SELECT count(*) FROM play_by_play) AS share,
       min(updated_at) AS first_seen_at, max(updated_at) AS last_seen_at
FROM (
    SELECT *, json_type(doc, '$."' || field || '"') AS kind
    FROM (
        SELECT game_id, updated_at, TRY_CAST(raw_json AS JSON) AS doc,
               unnest(json_keys(doc)) AS field
        FROM play_by_play
    )
)
GROUP BY 1, 2
