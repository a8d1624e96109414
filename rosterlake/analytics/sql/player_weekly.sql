SELECT region, fk_player, player_name, fk_time, stage_id, week_number,
       count(*) AS maps, sum(fantasy_score) AS total_score, avg(fantasy_score) AS avg_score
FROM fact JOIN weeks USING (stage_id, week_number) LEFT JOIN players USING (fk_player)
GROUP BY ALL
