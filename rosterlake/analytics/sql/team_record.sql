SELECT region, fk_team, count(*) AS n_matches, count(*) FILTER (match_win) AS wins,
       count(*) FILTER (NOT match_win) AS losses, count(*) FILTER (match_win IS NULL) AS undecided,
       avg(match_win::INT) AS win_rate
FROM team_results
GROUP BY ALL
