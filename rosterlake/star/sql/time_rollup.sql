SELECT ['map', 'match', 'week', 'stage', 'tournament', 'region'][
           1 + bit_count(grouping(tournament_id, stage_id, week_number, match_id, match_map_id))
       ] AS level,
       region, tournament_id, stage_id, week_number, match_id, match_map_id,
       count(*) AS n_rows, sum(fantasy_score) AS total_score
FROM fact
GROUP BY region, ROLLUP (tournament_id, stage_id, week_number, match_id, match_map_id)
