WITH meetings AS (
    SELECT *, least(team1_id, team2_id) AS team_a, greatest(team1_id, team2_id) AS team_b
    FROM decided_contests
)
SELECT team_a, team_b,
       count(DISTINCT m.id) FILTER (m.winning_team_id = team_a) AS a_wins,
       count(DISTINCT m.id) FILTER (m.winning_team_id = team_b) AS b_wins,
       count(*) FILTER (g.winning_team_id = team_a) AS a_maps,
       count(*) FILTER (g.winning_team_id = team_b) AS b_maps,
       last(m.id ORDER BY start_date NULLS FIRST, m.id) AS last_match_id,
       last(m.winning_team_id ORDER BY start_date NULLS FIRST, m.id) AS last_winner
FROM meetings m LEFT JOIN match_map g ON g.match_id = m.id
GROUP BY ALL
