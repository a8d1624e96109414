SELECT *, if(total_score IS NULL, NULL, rank() OVER (
    PARTITION BY roster_pool ORDER BY total_score DESC NULLS LAST
)) AS pool_rank
FROM (
    SELECT if(region = 'korea', 'korea', 'western') AS roster_pool, fk_player, player_name,
           count(*) AS maps, sum(fantasy_score) AS total_score, avg(fantasy_score) AS avg_score
    FROM fact LEFT JOIN players USING (fk_player)
    GROUP BY ALL
)
