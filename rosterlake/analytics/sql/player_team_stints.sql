WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY fk_player ORDER BY match_start, match_map_id, pms_id)
               AS seq,
           seq - row_number() OVER (
               PARTITION BY fk_player, fk_team ORDER BY match_start, match_map_id, pms_id
           ) AS run
    FROM fact WHERE fk_team IS NOT NULL AND match_start IS NOT NULL
)
SELECT fk_player, row_number() OVER career AS stint_number, fk_team,
       min(match_start) AS first_start, max(match_start) AS last_start, count(*) AS maps,
       lag(fk_team) OVER career AS previous_team
FROM runs
GROUP BY fk_player, fk_team, run
WINDOW career AS (PARTITION BY fk_player ORDER BY min(seq))
