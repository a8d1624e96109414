SELECT DISTINCT
    fk_time AS id, week_number, stage_id, stage_name, stage_type, tournament_id, fk_region
FROM fact JOIN weeks USING (stage_id, week_number)
