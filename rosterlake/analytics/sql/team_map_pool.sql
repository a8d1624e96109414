WITH sides AS (
    SELECT map_id AS fk_map, g.winning_team_id AS winner,
           unnest([team1_id, team2_id]) AS fk_team, unnest([team2_id, team1_id]) AS opponent,
           unnest([team1_ban_id, team2_ban_id]) AS ban
    FROM match_map g JOIN contests m ON m.id = match_id
    WHERE map_id IS NOT NULL
)
SELECT fk_team, fk_map, count(*) AS maps, count(*) FILTER (winner = fk_team) AS wins,
       count(*) FILTER (winner = opponent) AS losses, wins / nullif(wins + losses, 0) AS win_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY fk_team) AS play_share,
       first(ban ORDER BY times_banned DESC, ban) AS top_ban
FROM (SELECT *, count(ban) OVER (PARTITION BY fk_team, fk_map, ban) AS times_banned FROM sides)
GROUP BY fk_team, fk_map
