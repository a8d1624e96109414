WITH cells AS (
    SELECT id AS pms_id, counter_name, role, counter_value,
           row_number() OVER (peers ORDER BY counter_value) AS place, count(*) OVER peers AS n
    FROM player_map_stats UNPIVOT (counter_value FOR counter_name IN (
        eliminations, assists, deaths, damage_dealt, healing_done, damage_mitigated
    ))
    WINDOW peers AS (PARTITION BY role, counter_name)
)
SELECT pms_id, counter_name, role, counter_value,
       max(counter_value) FILTER (place = (99 * n + 99) // 100)
           OVER (PARTITION BY role, counter_name) AS p99
FROM cells
QUALIFY counter_value < 0 OR counter_value > 3 * p99
