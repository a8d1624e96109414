SELECT *,
       if(avg_score IS NULL, NULL, cume_dist() OVER (
           PARTITION BY region, role, avg_score IS NULL ORDER BY avg_score
       )) AS score_pct,
       if(avg_assists IS NULL, NULL, cume_dist() OVER (
           PARTITION BY region, role, avg_assists IS NULL ORDER BY avg_assists
       )) AS assists_pct,
       if(avg_mitigated IS NULL, NULL, cume_dist() OVER (
           PARTITION BY region, role, avg_mitigated IS NULL ORDER BY avg_mitigated
       )) AS mitigated_pct
FROM (
    SELECT region, role, fk_player, count(*) AS maps, avg(fantasy_score) AS avg_score,
           avg(assists) AS avg_assists, avg(mitigated) AS avg_mitigated
    FROM fact WHERE role IS NOT NULL GROUP BY ALL
)
