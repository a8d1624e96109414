SELECT fk_player, fk_time, price
FROM holding_prices JOIN weeks USING (stage_id, week_number) JOIN players USING (fk_player)
