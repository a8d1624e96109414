SELECT pms_id, fk_player, match_id, fantasy_score AS cached_score,
       floor(eliminations / 3) - deaths + floor((damage + healing) / 1000) / 2 AS computed_score,
       CASE WHEN cached_score IS NULL THEN 'missing_score'
            WHEN computed_score IS NULL THEN 'missing_input'
            ELSE 'stale' END AS finding
FROM fact
WHERE cached_score IS DISTINCT FROM computed_score
