SELECT *, if(value_rating IS NULL, NULL, rank() OVER (
    PARTITION BY stage_id, week_number ORDER BY value_rating DESC NULLS LAST
)) AS value_rank
FROM (
    SELECT fk_player, stage_id, week_number, sum(fantasy_score) AS total_score, price,
           total_score / nullif(price, 0) AS value_rating
    FROM fact
    LEFT JOIN (FROM holding_prices SEMI JOIN players USING (fk_player))
        USING (fk_player, stage_id, week_number)
    WHERE week_number IS NOT NULL
    GROUP BY fk_player, stage_id, week_number, price
)
