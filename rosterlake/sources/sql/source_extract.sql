WITH filled AS (
    SELECT 'tournament' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM tournament
    UNION ALL BY NAME
    SELECT 'tournament_phase' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM tournament_phase
    UNION ALL BY NAME
    SELECT 'tournament_match' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM tournament_match
    UNION ALL BY NAME
    SELECT 'match_map' AS table_name, count(*) AS n_rows,
           count(COLUMNS(* EXCLUDE (team1_score, team2_score)))
    FROM match_map
    UNION ALL BY NAME
    SELECT 'player_map_stats' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM player_map_stats
    UNION ALL BY NAME
    SELECT 'person' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM person
    UNION ALL BY NAME
    SELECT 'team' AS table_name, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (initials, region)))
    FROM team
    UNION ALL BY NAME
    SELECT 'game_map' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM game_map
    UNION ALL BY NAME
    SELECT 'game_hero' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM game_hero
)
SELECT table_name, column_name,
       CASE WHEN ends_with(column_name, '_date') THEN 'timestamp_ntz'
            WHEN column_name = 'complete' THEN 'boolean'
            WHEN column_name = 'cached_fantasy_score' THEN 'double'
            WHEN column_name IN (
                'name', 'region', 'tier', 'type', 'role', 'alias', 'job', 'mode', 'game_role'
            ) THEN 'string'
            ELSE 'bigint' END AS column_type,
       n_rows, n_rows - n_filled AS n_nulls
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
