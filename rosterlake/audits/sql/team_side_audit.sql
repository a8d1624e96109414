WITH maps AS (
    SELECT g.id AS match_map_id, match_id, team1_id, team2_id
    FROM match_map g JOIN scoped_matches m ON m.id = match_id
),
sides AS (
    SELECT match_map_id, team1_id AS team_id FROM maps WHERE team1_id IS NOT NULL
    UNION SELECT match_map_id, team2_id FROM maps WHERE team2_id IS NOT NULL
    UNION SELECT match_map_id, team_id FROM player_map_stats
),
counted AS (
    SELECT sides.*, count(s.id) AS n_rows, count(DISTINCT person_id) AS n_players
    FROM sides LEFT JOIN player_map_stats s
        ON s.match_map_id = sides.match_map_id AND s.team_id IS NOT DISTINCT FROM sides.team_id
    GROUP BY ALL
)
SELECT match_map_id, team_id, match_id, n_rows, n_players,
       CASE WHEN team_id IS NULL THEN 'no_team'
            WHEN (team_id IN (team1_id, team2_id)) IS NOT TRUE THEN 'not_in_match'
            WHEN n_rows = 0 THEN 'no_stats'
            WHEN n_rows <> 5 OR n_players <> 5 THEN 'wrong_size' END AS finding
FROM counted JOIN maps USING (match_map_id)
WHERE finding IS NOT NULL
