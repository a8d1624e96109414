SELECT fk_team, match_id, region, tournament_id,
       count(DISTINCT match_map_id) AS maps_played,
       count(DISTINCT match_map_id) FILTER (map_win) AS maps_won,
       sum(fantasy_score) AS fantasy_score,
       sum(eliminations)::BIGINT AS eliminations, sum(deaths)::BIGINT AS deaths
FROM changed_fact
WHERE fk_team IS NOT NULL
GROUP BY ALL
