WITH prices AS (FROM holding_prices SEMI JOIN players USING (fk_player)),
scores AS (
    SELECT fk_player, stage_id, week_number, count(*) AS maps, sum(fantasy_score) AS score
    FROM fact GROUP BY ALL
)
SELECT now.fk_player, now.stage_id, now.week_number, now.price,
       now.price - past.price AS price_change,
       coalesce(past.maps, 0) AS previous_maps, past.score AS previous_score
FROM prices now
JOIN (FROM prices LEFT JOIN scores USING (fk_player, stage_id, week_number)) past
    ON past.fk_player = now.fk_player AND past.stage_id = now.stage_id
    AND past.week_number = now.week_number - 1
