SELECT row_number() OVER (ORDER BY stage_id, week_number) AS id,
       stage_id, week_number, stage_type, region,
       count(*) AS n_rows, count(DISTINCT match_id) AS n_matches, sum(fantasy_score) AS total_score
FROM (SELECT * REPLACE (if(stage_type = 'bracket', 1, week_number) AS week_number) FROM fact)
WHERE week_number IS NOT NULL
GROUP BY stage_id, week_number, stage_type, region
