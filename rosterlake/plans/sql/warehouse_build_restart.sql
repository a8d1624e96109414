SELECT region, tournament_id, count(*) AS n_rows, sum(fantasy_score) AS total_score,
       count(DISTINCT fk_time) AS n_weeks, max(fk_time) AS last_fk_time, 0::BIGINT AS n_unresolved
FROM fact LEFT JOIN weeks USING (stage_id, week_number)
GROUP BY region, tournament_id
