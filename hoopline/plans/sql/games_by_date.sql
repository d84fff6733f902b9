-- Games per UTC day.
SELECT row_number() OVER (ORDER BY game_day NULLS LAST) AS position, *
FROM (SELECT timezone('UTC', game_date)::DATE AS game_day, count(*) AS games FROM games GROUP BY 1)
