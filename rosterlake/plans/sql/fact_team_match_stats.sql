SELECT fk_team, match_id, fk_opponent, region, tournament_id, match_win,
       count(DISTINCT match_map_id) AS maps_played,
       count(DISTINCT match_map_id) FILTER (map_win) AS maps_won,
       sum(fantasy_score) AS fantasy_score, sum(eliminations)::BIGINT AS eliminations,
       sum(assists)::BIGINT AS assists, sum(deaths)::BIGINT AS deaths,
       sum(damage)::BIGINT AS damage, sum(healing)::BIGINT AS healing,
       sum(mitigated)::BIGINT AS mitigated
FROM fact
WHERE fk_team IS NOT NULL
GROUP BY ALL
