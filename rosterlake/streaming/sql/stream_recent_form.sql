SELECT fk_player, count(*) AS career_maps, avg(fantasy_score) AS career_avg,
       avg(fantasy_score) FILTER (age <= 5) AS recent_avg,
       max(pms_id) FILTER (age = 1) AS last_pms_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fk_player ORDER BY match_start DESC NULLS LAST, match_map_id DESC, pms_id DESC
    ) AS age
    FROM fact
)
GROUP BY ALL
