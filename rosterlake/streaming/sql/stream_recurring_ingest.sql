SELECT tournament_id, fk_player, region, count(*) AS maps, count(*) FILTER (map_win) AS maps_won,
       sum(fantasy_score) AS total_score
FROM changed_fact
GROUP BY ALL
