SELECT 'output' AS section, table_name AS item, n_rows FROM table_sizes
UNION ALL SELECT 'source', 'tournament', count(*) FROM tournament
UNION ALL SELECT 'source', 'tournament_phase', count(*) FROM tournament_phase
UNION ALL SELECT 'source', 'tournament_match', count(*) FROM tournament_match
UNION ALL SELECT 'source', 'match_map', count(*) FROM match_map
UNION ALL SELECT 'source', 'player_map_stats', count(*) FROM player_map_stats
UNION ALL SELECT 'source', 'person', count(*) FROM person
UNION ALL SELECT 'source', 'team', count(*) FROM team
UNION ALL SELECT 'source', 'game_map', count(*) FROM game_map
UNION ALL SELECT 'source', 'game_hero', count(*) FROM game_hero
UNION ALL SELECT 'notice', 'non_players', count(*) FROM person WHERE job IS DISTINCT FROM 'player'
UNION ALL SELECT 'notice', 'null_week', count(*) FROM fact WHERE week_number IS NULL
