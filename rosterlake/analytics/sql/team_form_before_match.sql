WITH sides AS (
    SELECT *, team1_id AS fk_team, team2_id AS fk_opponent FROM contests
    UNION ALL SELECT *, team2_id, team1_id FROM contests
),
records AS (
    SELECT now.id AS match_id, now.fk_team, now.fk_opponent, now.region,
           count(*) FILTER (past.winning_team_id = past.fk_team) AS prior_wins,
           count(*) FILTER (past.winning_team_id = past.fk_opponent) AS prior_losses,
           prior_wins / nullif(prior_wins + prior_losses, 0) AS prior_win_rate
    FROM sides now LEFT JOIN sides past
        ON past.region = now.region AND past.fk_team = now.fk_team
        AND past.start_date < now.start_date
    WHERE now.start_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT own.*, other.prior_win_rate AS opponent_win_rate,
       CASE WHEN opponent_win_rate >= 0.5 THEN 'strong' WHEN opponent_win_rate < 0.5 THEN 'weak'
            ELSE 'unrated' END AS opponent_tier
FROM records own
JOIN records other ON other.match_id = own.match_id AND other.fk_team = own.fk_opponent
