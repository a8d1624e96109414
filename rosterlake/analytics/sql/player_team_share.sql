SELECT own.tournament_id, fk_team, own.fk_player, count(DISTINCT match_map_id) AS maps,
       coalesce(sum(eliminations) FILTER (f.fk_player = own.fk_player), 0)
           / nullif(sum(eliminations), 0) AS elimination_share,
       coalesce(sum(damage) FILTER (f.fk_player = own.fk_player), 0)
           / nullif(sum(damage), 0) AS damage_share,
       coalesce(sum(healing) FILTER (f.fk_player = own.fk_player), 0)
           / nullif(sum(healing), 0) AS healing_share
FROM (SELECT DISTINCT tournament_id, match_map_id, fk_team, fk_player FROM fact) own
JOIN fact f USING (match_map_id, fk_team)
GROUP BY 1, 2, 3
