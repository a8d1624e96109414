SELECT fk_player, count(*) AS maps,
       if(maps > 1, round(regr_slope(fantasy_score, -age), 6), NULL) AS slope,
       CASE sign(slope) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS trend
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fk_player ORDER BY match_start DESC NULLS LAST, match_map_id DESC, pms_id DESC
    ) AS age
    FROM fact WHERE fantasy_score IS NOT NULL
)
WHERE age <= 10
GROUP BY fk_player
