SELECT t.region, t.fk_team, count(*) AS n_matches, count(win_rate) AS rated_matches,
       avg(win_rate) AS schedule_strength
FROM team_results t LEFT JOIN win_rates r ON r.region = t.region AND r.fk_team = t.fk_opponent
GROUP BY ALL
