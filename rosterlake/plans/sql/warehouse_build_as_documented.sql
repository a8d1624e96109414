WITH placed AS (
    SELECT f.* REPLACE (
        if(f.region = 'global', team.region, f.region) AS region,
        if(stage_type = 'bracket', 1, week_number) AS week_number
    )
    FROM any_region_fact f LEFT JOIN team ON team.id = fk_team
),
covered AS (SELECT * FROM placed WHERE region IN ('NA', 'EMEA', 'korea')),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY stage_id, week_number) AS fk_time
    FROM (SELECT DISTINCT stage_id, week_number FROM covered WHERE week_number IS NOT NULL)
),
persons AS (SELECT fk_player AS id, row_number() OVER (ORDER BY fk_player) AS n FROM players),
teams AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM team),
maps AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM game_map),
heroes AS (SELECT id, row_number() OVER (ORDER BY id) AS n FROM game_hero)
SELECT (SELECT n FROM persons WHERE id = f.fk_player) AS fk_player,
       (SELECT n FROM teams WHERE id = f.fk_team) AS fk_team,
       (SELECT n FROM teams WHERE id = f.fk_opponent) AS fk_opponent,
       (SELECT n FROM maps WHERE id = f.fk_map) AS fk_map,
       fk_time, list_position(['NA', 'EMEA', 'korea'], region)::BIGINT AS fk_region,
       (SELECT n FROM heroes WHERE id = f.fk_team_ban) AS fk_team_ban,
       (SELECT n FROM heroes WHERE id = f.fk_opponent_ban) AS fk_opponent_ban,
       role, match_id, fantasy_score, eliminations, assists, deaths, damage, healing, mitigated,
       map_win, match_win, region, tournament_id
FROM covered f LEFT JOIN numbered USING (stage_id, week_number)
