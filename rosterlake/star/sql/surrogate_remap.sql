WITH persons AS (SELECT fk_player AS id, row_number() OVER (ORDER BY fk_player) AS n FROM players),
teams AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM team),
maps AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM game_map),
heroes AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM game_hero)
SELECT pms_id,
       (SELECT n FROM persons WHERE id = f.fk_player) AS fk_player,
       (SELECT n FROM teams WHERE id = f.fk_team) AS fk_team,
       (SELECT n FROM teams WHERE id = f.fk_opponent) AS fk_opponent,
       (SELECT n FROM maps WHERE id = f.fk_map) AS fk_map,
       (SELECT n FROM heroes WHERE id = f.fk_team_ban) AS fk_team_ban,
       (SELECT n FROM heroes WHERE id = f.fk_opponent_ban) AS fk_opponent_ban
FROM fact f
