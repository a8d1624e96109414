SELECT home AS region, tournament_id, is_global, count(*) AS n_rows,
       count(DISTINCT fk_team) AS n_teams, count(DISTINCT fk_player) AS n_players,
       sum(fantasy_score) AS total_score
FROM (
    SELECT f.* EXCLUDE region, f.region = 'global' AS is_global,
           if(is_global, team.region, f.region) AS home
    FROM any_region_fact f LEFT JOIN team ON team.id = fk_team
)
WHERE home IN ('NA', 'EMEA', 'korea')
GROUP BY ALL
