SELECT id AS pms_id,
       floor(eliminations / 3) AS elimination_points,
       (-deaths)::DOUBLE AS death_points,
       floor((damage_dealt + healing_done) / 1000) / 2 AS output_points,
       elimination_points + death_points + output_points AS fantasy_score
FROM player_map_stats
