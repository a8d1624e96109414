WITH aged AS (
    SELECT fk_player, stage_id, week_number, row_number() OVER (
        PARTITION BY region, fk_player
        ORDER BY min(match_start) DESC, stage_id DESC, week_number DESC
    ) AS age
    FROM fact WHERE week_number IS NOT NULL GROUP BY region, fk_player, stage_id, week_number
)
SELECT region, fk_player, max(age) AS n_weeks, count(*) AS maps,
       sum(fantasy_score) AS total_score, avg(fantasy_score) AS avg_score
FROM fact JOIN aged USING (fk_player, stage_id, week_number)
WHERE age <= 3
GROUP BY ALL
