SELECT region, tournament_id,
       if(stage IS NULL, NULL, rank() OVER (ORDER BY stage NULLS LAST, week_number)) AS fk_time,
       stage AS stage_id, week_number,
       count(*) AS n_rows, count(DISTINCT match_id) AS n_matches, sum(fantasy_score) AS total_score
FROM (SELECT *, if(week_number IS NULL, NULL, stage_id) AS stage FROM complete_fact)
GROUP BY region, tournament_id, stage, week_number
