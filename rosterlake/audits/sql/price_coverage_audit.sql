SELECT stage_id, count(*) AS n_player_weeks, count(*) - count(price) AS n_unpriced,
       count(*) FILTER (price <= 0) AS n_free, count(*) FILTER (late) AS n_priced_late
FROM (
    SELECT fk_player, stage_id, week_number, price, bool_or(match_start < published_at) AS late
    FROM fact
    JOIN players USING (fk_player)
    LEFT JOIN holding_prices USING (fk_player, stage_id, week_number)
    WHERE week_number IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
