SELECT fk_player, maps, avg_score, score_stddev, scores[(maps + 9) // 10] AS floor_score,
       scores[(maps + 1) // 2] AS median_score, scores[(9 * maps + 9) // 10] AS ceiling_score
FROM (
    SELECT fk_player, count(*) AS maps, avg(fantasy_score) AS avg_score,
           stddev_samp(fantasy_score) AS score_stddev, list_sort(list(fantasy_score)) AS scores
    FROM fact WHERE fantasy_score IS NOT NULL GROUP BY ALL
)
