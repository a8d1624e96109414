SELECT pms_id, fk_player, row_number() OVER career AS map_seq, fantasy_score,
       avg(fantasy_score) OVER (career ROWS 4 PRECEDING) AS rolling_avg,
       fantasy_score - lag(fantasy_score) OVER career AS score_change
FROM fact
WINDOW career AS (PARTITION BY fk_player ORDER BY match_start NULLS FIRST, match_map_id, pms_id)
