SELECT fk_player, fk_team, fk_opponent, fk_map, fk_time, fk_region, fk_team_ban, fk_opponent_ban,
       role, match_id, fantasy_score, eliminations, assists, deaths, damage, healing, mitigated,
       map_win, match_win, region, tournament_id
FROM fact LEFT JOIN weeks USING (stage_id, week_number)
