SELECT region, stage_id, week_number,
       row_number() OVER (
           PARTITION BY stage_id, week_number ORDER BY sum(fantasy_score) DESC, fk_player
       ) AS place,
       fk_player, count(*) AS maps, sum(fantasy_score) AS total_score
FROM fact
WHERE week_number IS NOT NULL AND fantasy_score IS NOT NULL
GROUP BY region, stage_id, week_number, fk_player
QUALIFY place <= 10
