WITH named AS (SELECT f.*, g.mode, g.name FROM fact f LEFT JOIN game_map g ON g.id = fk_map)
SELECT fk_player, 'map' AS level, mode AS map_type, fk_map, name AS map_name,
       count(*) AS maps, avg(fantasy_score) AS avg_score, avg(map_win::INT) AS win_rate
FROM named GROUP BY ALL
UNION ALL
SELECT fk_player, 'mode', mode, NULL, NULL, count(*), avg(fantasy_score), avg(map_win::INT)
FROM named GROUP BY ALL
