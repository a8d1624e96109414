SELECT fk_player, level,
       count(*) FILTER (won) AS win_maps, count(*) FILTER (NOT won) AS loss_maps,
       avg(fantasy_score) FILTER (won) AS win_avg, avg(fantasy_score) FILTER (NOT won) AS loss_avg,
       win_avg - loss_avg AS gap
FROM fact UNPIVOT (won FOR level IN (map_win AS "map", match_win AS "match"))
GROUP BY fk_player, level
