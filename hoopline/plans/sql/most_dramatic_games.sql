-- Each month's ten games with the most lead changes and the widest swing.
-- uses: game_stats
SELECT strftime(timezone('UTC', game_date), '%Y-%m') AS month,
       row_number() OVER (
           PARTITION BY month
           ORDER BY lead_changes DESC, win_probability_swing DESC NULLS LAST, game_id
       ) AS position,
       game_id, short_name, lead_changes, win_probability_swing, abs_final_margin
FROM game_stats
WHERE game_date IS NOT NULL AND home_score_final IS NOT NULL
QUALIFY position <= 10
