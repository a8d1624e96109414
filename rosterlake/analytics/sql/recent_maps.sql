SELECT fk_player, count(*) AS maps, sum(fantasy_score) AS total_score,
       avg(fantasy_score) AS avg_score, max(match_start) FILTER (age = 1) AS last_start
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fk_player ORDER BY match_start DESC NULLS LAST, match_map_id DESC, pms_id DESC
    ) AS age
    FROM fact
)
WHERE age <= 5
GROUP BY ALL
