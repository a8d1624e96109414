SELECT pms_id, match_id, f.region AS region_name,
       if(week_number IS NULL, NULL, f.stage_name) AS stage_name, week_number, player_name, role,
       own.name AS team_name, other.name AS opponent_name, g.name AS map_name, g.mode AS map_type,
       own_ban.name AS team_ban_name, other_ban.name AS opponent_ban_name, fantasy_score
FROM fact f
LEFT JOIN players USING (fk_player)
LEFT JOIN team own ON own.id = fk_team
LEFT JOIN team other ON other.id = fk_opponent
LEFT JOIN game_map g ON g.id = fk_map
LEFT JOIN game_hero own_ban ON own_ban.id = fk_team_ban
LEFT JOIN game_hero other_ban ON other_ban.id = fk_opponent_ban
