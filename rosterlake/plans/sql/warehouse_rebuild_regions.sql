SELECT region, tournament_id, fk_region, count(*) AS n_rows,
       min(fk_time) FILTER (week_number IS NOT NULL) AS first_fk_time,
       max(fk_time) FILTER (week_number IS NOT NULL) AS last_fk_time
FROM (
    SELECT *, dense_rank() OVER (ORDER BY week_number IS NULL, stage_id, week_number) AS fk_time
    FROM any_region_fact WHERE region IN ('korea', 'japan', 'emea')
)
GROUP BY ALL
