WITH numbered AS (
    SELECT stage_id, week_number,
           row_number() OVER (ORDER BY bool_and(era = 'changed'), stage_id, week_number) AS fk_time
    FROM (FROM complete_fact UNION ALL FROM changed_fact)
    WHERE week_number IS NOT NULL
    GROUP BY stage_id, week_number
)
SELECT fk_player, fk_team, fk_map, match_id, fantasy_score, region, tournament_id,
       n.fk_time, n.stage_id, n.week_number
FROM changed_fact f
LEFT JOIN numbered n ON n.stage_id = f.stage_id AND n.week_number = f.week_number
