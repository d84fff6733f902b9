-- The display texts of every game.
-- uses: game_stats
SELECT game_id, coalesce(nullif(short_name, ''), game_id) AS title,
       coalesce(nullif(status, ''), 'unknown') AS status_text,
       coalesce(strftime(timezone('UTC', game_date), '%B %-d, %Y'), 'Unknown date') AS date_text,
       title || ' - '
             || coalesce(strftime(timezone('UTC', game_date), '%b %-d, %Y'), 'Unknown date')
             || coalesce(' - ' || away_score_final || '-' || home_score_final, '') AS picker_label,
       coalesce(coalesce(away_team_abbrev, 'n/a') || ' ' || away_score_final || ' - '
                || coalesce(home_team_abbrev, 'n/a') || ' ' || home_score_final,
                'n/a') AS score_text,
       coalesce(printf('%.1f%%', final_home_win_probability * 100), 'n/a') AS probability_text,
       coalesce(printf('%.1f%%', win_probability_swing * 100), 'n/a') AS swing_text,
       coalesce(format('{:,}', lead_changes), 'n/a') AS lead_changes_text,
       coalesce(format('{:,}', total_plays), 'n/a') AS total_plays_text
FROM game_stats
