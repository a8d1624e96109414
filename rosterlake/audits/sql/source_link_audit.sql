WITH links(table_name, column_name, parent) AS (
    VALUES ('tournament_phase', 'tournament_id', 'tournament'),
           ('tournament_match', 'tournament_phase_id', 'tournament_phase'),
           ('tournament_match', 'team1_id', 'team'),
           ('tournament_match', 'team2_id', 'team'),
           ('tournament_match', 'winning_team_id', 'team'),
           ('match_map', 'match_id', 'tournament_match'),
           ('match_map', 'map_id', 'game_map'),
           ('match_map', 'team1_ban_id', 'game_hero'),
           ('match_map', 'team2_ban_id', 'game_hero'),
           ('match_map', 'winning_team_id', 'team'),
           ('player_map_stats', 'match_map_id', 'match_map'),
           ('player_map_stats', 'person_id', 'person'),
           ('player_map_stats', 'team_id', 'team')
),
all_rows AS (
    SELECT 'tournament' AS table_name, id FROM tournament
    UNION ALL BY NAME SELECT 'tournament_phase' AS table_name, * FROM tournament_phase
    UNION ALL BY NAME SELECT 'tournament_match' AS table_name, * FROM tournament_match
    UNION ALL BY NAME SELECT 'match_map' AS table_name, * FROM match_map
    UNION ALL BY NAME SELECT 'player_map_stats' AS table_name, * FROM player_map_stats
    UNION ALL BY NAME SELECT 'person' AS table_name, id FROM person
    UNION ALL BY NAME SELECT 'team' AS table_name, id FROM team
    UNION ALL BY NAME SELECT 'game_map' AS table_name, id FROM game_map
    UNION ALL BY NAME SELECT 'game_hero' AS table_name, id FROM game_hero
),
cells AS (
    SELECT table_name, id, column_name, target
    FROM all_rows UNPIVOT INCLUDE NULLS (target FOR column_name IN (COLUMNS('_id$')))
)
SELECT links.table_name, links.column_name, count(cells.id) AS n_rows,
       count(cells.id) - count(target) AS n_null,
       count(target) FILTER (found.id IS NULL) AS n_dangling,
       count(DISTINCT target) FILTER (found.id IS NULL) AS n_missing_ids
FROM links
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN all_rows found ON found.table_name = parent AND found.id = target
GROUP BY ALL
