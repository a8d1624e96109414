SELECT match_id, winner AS winning_team_id, n_maps, team1_maps, team2_maps,
       CASE WHEN winner NOT IN (team1_id, team2_id) THEN 'winner_not_in_match'
            WHEN winner = team1_id AND team1_maps < team2_maps THEN 'winner_contradicted'
            WHEN winner = team2_id AND team2_maps < team1_maps THEN 'winner_contradicted'
            WHEN winner IS NULL AND team1_maps <> team2_maps AND n_complete = n_maps
                THEN 'winner_missing' END AS finding
FROM (
    SELECT m.id AS match_id, team1_id, team2_id, m.winning_team_id AS winner,
           count(g.id) AS n_maps, count(*) FILTER (complete) AS n_complete,
           count(*) FILTER (g.winning_team_id = team1_id) AS team1_maps,
           count(*) FILTER (g.winning_team_id = team2_id) AS team2_maps
    FROM tournament_match m LEFT JOIN match_map g ON g.match_id = m.id
    WHERE team1_id <> team2_id
    GROUP BY ALL
)
WHERE finding IS NOT NULL
