SELECT match_map_id, team_id, match_id, if(complete, 'final', 'live') AS status, count(*) AS n_rows,
       coalesce(sum(cached_fantasy_score), 0) AS live_score,
       coalesce(sum(cached_fantasy_score) FILTER (complete), 0) AS counted_score
FROM last_stat_change s JOIN last_map_change g ON g.id = match_map_id
WHERE s.op <> 'delete' AND g.op <> 'delete' AND person_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
