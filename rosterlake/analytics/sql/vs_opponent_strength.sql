SELECT f.region, fk_player,
       CASE WHEN win_rate >= 0.5 THEN 'strong' WHEN win_rate < 0.5 THEN 'weak' ELSE 'unrated' END
           AS opponent_tier,
       count(*) AS maps, avg(fantasy_score) AS avg_score, avg(eliminations) AS avg_eliminations,
       avg(assists) AS avg_assists, avg(deaths) AS avg_deaths, avg(damage) AS avg_damage,
       avg(healing) AS avg_healing, avg(mitigated) AS avg_mitigated
FROM fact f LEFT JOIN win_rates r ON r.region = f.region AND r.fk_team = f.fk_opponent
GROUP BY ALL
