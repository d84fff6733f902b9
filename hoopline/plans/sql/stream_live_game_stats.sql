-- Each game's last score and leads.
-- uses: final_plays, lead_change_plays
SELECT game_id, total_plays, play_id AS last_play_id, period, clock_display, home_score, away_score,
       (SELECT count(*) FROM lead_change_plays c WHERE c.game_id = totals.game_id) AS lead_changes,
       list_max(margins) AS largest_home_lead, abs(list_min(margins)) AS largest_away_lead
FROM (
    SELECT game_id, count(*) AS total_plays,
           list(score_margin) FILTER (home_score IS NOT NULL AND away_score IS NOT NULL) AS margins
    FROM play_by_play
    GROUP BY game_id
) totals
LEFT JOIN final_plays USING (game_id)
