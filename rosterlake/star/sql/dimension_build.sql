SELECT 'dim_region' AS dimension, id::BIGINT AS id, name, NULL::VARCHAR AS category
FROM (VALUES (1, 'NA'), (2, 'EMEA'), (3, 'korea')) AS regions(id, name)
UNION ALL SELECT 'dim_player', fk_player, player_name, NULL FROM players
UNION ALL SELECT 'dim_team', id, name, NULL FROM team
UNION ALL SELECT 'dim_gamemap', id, name, mode FROM game_map
UNION ALL SELECT 'dim_hero', id, name, game_role FROM game_hero
