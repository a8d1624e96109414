WITH maps AS (
    SELECT g.*, region, team1_id, team2_id FROM match_map g JOIN scoped_matches m ON m.id = match_id
),
bans AS (
    SELECT region, id AS played_map, unnest([team1_ban_id, team2_ban_id]) AS fk_hero,
           unnest([team1_id, team2_id]) = winning_team_id AS won
    FROM maps
),
heroes AS (
    SELECT unnest(['NA', 'EMEA', 'korea']) AS region, id AS fk_hero, name AS hero_name
    FROM game_hero
)
SELECT region, fk_hero, hero_name, count(played_map) AS bans,
       count(DISTINCT played_map) AS maps_banned, maps_banned / max(region_maps) AS ban_rate,
       avg(won::INT) AS banning_win_rate
FROM heroes
JOIN (SELECT region, count(*) AS region_maps FROM maps GROUP BY ALL) USING (region)
LEFT JOIN bans USING (region, fk_hero)
GROUP BY region, fk_hero, hero_name
