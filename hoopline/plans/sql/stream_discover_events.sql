-- Every listed event once, with what the warehouse knows of it.
-- uses: scoreboard_events
SELECT DISTINCT event_id, game_id IS NOT NULL AS in_warehouse, status AS stored_status
FROM scoreboard_events LEFT JOIN games ON game_id = event_id
