SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS n_changes,
       count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (op <> 'delete' AND person_id IS NULL) AS n_null_person,
       count(*) FILTER (
           op <> 'delete' AND cached_fantasy_score IS DISTINCT FROM
               floor(eliminations / 3) - deaths + floor((damage_dealt + healing_done) / 1000) / 2
       ) AS n_score_mismatch
FROM (SELECT DISTINCT * FROM stat_change)
GROUP BY ALL
