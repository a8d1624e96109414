SELECT tournament_id,
       if(week_number IS NULL, NULL, f.stage_id) AS stage_id,
       if(week_number IS NULL, NULL, f.stage_name) AS stage_name,
       count(*) AS n_rows, count(DISTINCT match_id) AS n_matches,
       count(DISTINCT fk_player) AS n_players, sum(fantasy_score) AS total_score
FROM fact f
WHERE region = 'korea'
GROUP BY 1, 2, 3
