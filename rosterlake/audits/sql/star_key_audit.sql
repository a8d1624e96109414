WITH keys(key_name, dimension) AS (
    VALUES ('fk_player', 'player'), ('fk_team', 'team'), ('fk_opponent', 'team'), ('fk_map', 'map'),
           ('fk_team_ban', 'hero'), ('fk_opponent_ban', 'hero')
),
members AS (
    SELECT key_name, id
    FROM keys JOIN (
        SELECT 'player' AS dimension, fk_player AS id FROM players
        UNION ALL SELECT 'team', id FROM team
        UNION ALL SELECT 'map', id FROM game_map
        UNION ALL SELECT 'hero', id FROM game_hero
    ) USING (dimension)
),
uses AS (
    SELECT key_name, id
    FROM fact UNPIVOT INCLUDE NULLS (
        id FOR key_name IN (fk_player, fk_team, fk_opponent, fk_map, fk_team_ban, fk_opponent_ban)
    )
),
findings AS (
    SELECT key_name, 'resolved' AS finding FROM uses SEMI JOIN members USING (key_name, id)
    UNION ALL
    SELECT key_name, if(id IS NULL, 'null', 'unresolved')
    FROM uses ANTI JOIN members USING (key_name, id)
    UNION ALL
    SELECT key_name, 'unused' FROM members ANTI JOIN uses USING (key_name, id)
)
SELECT key_name,
       count(*) FILTER (finding = 'null') AS n_null,
       count(*) FILTER (finding = 'resolved') AS n_resolved,
       count(*) FILTER (finding = 'unresolved') AS n_unresolved,
       count(*) FILTER (finding = 'unused') AS n_unused_members
FROM keys LEFT JOIN findings USING (key_name)
GROUP BY ALL
