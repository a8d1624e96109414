WITH scored AS (SELECT * FROM fact WHERE role IS NOT NULL AND fantasy_score IS NOT NULL),
under_ban AS (
    SELECT pms_id, role, fantasy_score, fk_team_ban AS fk_hero FROM scored
    UNION SELECT pms_id, role, fantasy_score, fk_opponent_ban FROM scored
),
roles AS (SELECT role, count(*) AS n, sum(fantasy_score) AS points FROM scored GROUP BY ALL)
SELECT fk_hero, game_role AS hero_role, role, count(*) AS banned_rows,
       avg(fantasy_score) AS banned_avg, n - count(*) AS other_rows,
       (points - sum(fantasy_score)) / nullif(other_rows, 0) AS other_avg
FROM under_ban JOIN game_hero ON id = fk_hero JOIN roles USING (role)
GROUP BY fk_hero, game_role, role, n, points
