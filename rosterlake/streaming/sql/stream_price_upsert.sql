SELECT person_id, stage_id, week_number, holding.price, holding.published_at,
       first(feed.price ORDER BY feed.published_at NULLS FIRST, feed.price) AS opening_price
FROM player_price feed
JOIN (SELECT *, fk_player AS person_id FROM holding_prices) holding
    USING (person_id, stage_id, week_number)
WHERE feed.price IS NOT NULL
GROUP BY ALL
