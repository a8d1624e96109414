WITH western AS (SELECT * FROM changed_fact WHERE region IN ('NA', 'EMEA'))
SELECT 'fact_team_match_stats' AS fact_name, tournament_id, fk_team, match_id, match_win,
       count(DISTINCT match_map_id) AS maps_played,
       count(DISTINCT match_map_id) FILTER (map_win) AS maps_won,
       sum(fantasy_score) AS fantasy_score
FROM western
WHERE fk_team IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT 'fact_player_price' AS fact_name, tournament_id, fk_player, stage_id, week_number, price
FROM holding_prices
JOIN (SELECT DISTINCT tournament_id, stage_id, week_number FROM western)
    USING (stage_id, week_number)
JOIN players USING (fk_player)
