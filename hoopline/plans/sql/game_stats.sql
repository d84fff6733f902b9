-- Every game with its statistics.
-- uses: final_plays, probable_plays, lead_change_plays
WITH totals AS (
    SELECT game_id,
           list(home_win_probability ORDER BY sequence_number, play_id)
               FILTER (home_win_probability IS NOT NULL) AS course,
           list(score_margin) FILTER (home_score IS NOT NULL AND away_score IS NOT NULL) AS margins,
           count(*) AS total_plays
    FROM probable_plays
    GROUP BY game_id
), stats AS (
    SELECT game_id, home_score AS home_score_final, away_score AS away_score_final,
           if(home_score > away_score, 'Home', 'Away') AS winner,
           home_score::BIGINT + away_score AS total_score, home_score - away_score AS final_margin,
           abs(final_margin) AS abs_final_margin, course[1] AS opening_home_win_probability,
           course[-1] AS final_home_win_probability,
           list_max(course) - list_min(course) AS win_probability_swing,
           (SELECT count(*) FROM lead_change_plays c WHERE c.game_id = totals.game_id)
               AS lead_changes,
           list_max(margins) AS largest_home_lead, abs(list_min(margins)) AS largest_away_lead,
           coalesce(len(course), 0) AS scored_plays, total_plays
    FROM totals JOIN final_plays USING (game_id)
)
SELECT game_id, game_date, short_name, status, home_team_abbrev, away_team_abbrev,
       stats.* EXCLUDE (game_id)
FROM games LEFT JOIN stats USING (game_id)
