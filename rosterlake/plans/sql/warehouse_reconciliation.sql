WITH contents AS (
    SELECT era, tournament_id, region, fk_player, fk_team, fk_opponent, fk_map, fk_team_ban,
           fk_opponent_ban, role, match_id, fantasy_score, eliminations, assists, deaths, damage,
           healing, mitigated, map_win, match_win, week_number
    FROM (FROM complete_fact UNION ALL FROM changed_fact)
),
copies AS (
    SELECT * EXCLUDE era, count(*) FILTER (era = 'snapshot') AS n_stored,
           count(*) FILTER (era = 'changed') AS n_due
    FROM contents GROUP BY ALL
)
SELECT tournament_id, sum(n_stored)::BIGINT AS stored_rows, sum(n_due)::BIGINT AS source_rows,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'obsolete'
            WHEN bool_and(n_stored = n_due) THEN 'current' ELSE 'stale' END AS status
FROM copies
GROUP BY tournament_id
