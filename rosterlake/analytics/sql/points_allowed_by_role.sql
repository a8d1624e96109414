SELECT tournament_id, fk_opponent, role, count(*) AS maps, avg(fantasy_score) AS avg_allowed,
       sum(sum(fantasy_score)) OVER peers / sum(count(*)) OVER peers AS role_avg,
       rank() OVER (peers ORDER BY avg(fantasy_score) DESC) AS matchup_rank
FROM fact
WHERE fk_opponent IS NOT NULL AND role IS NOT NULL AND fantasy_score IS NOT NULL
GROUP BY tournament_id, fk_opponent, role
WINDOW peers AS (PARTITION BY tournament_id, role)
