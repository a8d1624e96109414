SELECT fk_player, stage_id, week_number,
       CASE WHEN old_maps = 0 THEN 'added' WHEN new_maps = 0 THEN 'removed' ELSE 'changed' END
           AS status,
       old_maps, new_maps, old_score, new_score
FROM (
    SELECT fk_player, stage_id, week_number,
           count(*) FILTER (era = 'snapshot') AS old_maps,
           count(*) FILTER (era = 'changed') AS new_maps,
           coalesce(sum(fantasy_score) FILTER (era = 'snapshot'), 0) AS old_score,
           coalesce(sum(fantasy_score) FILTER (era = 'changed'), 0) AS new_score
    FROM (FROM complete_fact UNION ALL FROM changed_fact)
    WHERE week_number IS NOT NULL
    GROUP BY ALL
)
WHERE old_maps <> new_maps OR abs(old_score - new_score) > 0.000001
