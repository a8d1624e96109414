SELECT pms_id, fk_player AS person_id, fk_team AS team_id, match_id, fk_map AS map_id, complete,
       stage_id, stage_type AS phase_type, tournament_id, region, match_start, week_number,
       fk_opponent, fk_team_ban, fk_opponent_ban, map_win, match_win, fk_region
FROM wide
