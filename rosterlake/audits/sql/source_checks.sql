SELECT *, n_found = 0 AS passed
FROM (
    SELECT 'global_tournaments' AS check_name, count(*) FILTER (region = 'global') AS n_found,
           count(*) AS n_checked
    FROM tournament
    UNION ALL
    SELECT 'excluded_phases', count(*) FILTER (type IN ('groups', 'other')), count(*)
    FROM tournament_phase
    UNION ALL
    SELECT 'null_person_rows', count(*) FILTER (person_id IS NULL), count(*) FROM player_map_stats
    UNION ALL
    SELECT 'incomplete_maps', count(*) FILTER (complete IS NOT TRUE), count(*) FROM match_map
)
