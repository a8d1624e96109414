WITH sides AS (
    SELECT *, unnest([team1_id, team2_id]) AS fk_team, unnest([team2_id, team1_id]) AS fk_opponent
    FROM contests
),
results AS (
    SELECT s.tournament_id, p.id AS stage_id, p.type AS stage_type, fk_team,
           CASE s.winning_team_id WHEN fk_team THEN true WHEN fk_opponent THEN false END AS won,
           (SELECT count(*) FROM match_map g
            WHERE g.match_id = s.id AND g.winning_team_id = fk_team) AS own_maps,
           (SELECT count(*) FROM match_map g
            WHERE g.match_id = s.id AND g.winning_team_id = fk_opponent) AS other_maps
    FROM sides s JOIN tournament_phase p ON p.id = s.tournament_phase_id
),
totals AS (
    SELECT tournament_id, stage_id, stage_type, fk_team,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(*) FILTER (won IS NULL) AS undecided,
           sum(if(won IS NULL, 0, own_maps))::BIGINT AS maps_won,
           sum(if(won IS NULL, 0, other_maps))::BIGINT AS maps_lost
    FROM results GROUP BY ALL
)
SELECT *, maps_won - maps_lost AS map_diff,
       rank() OVER (PARTITION BY stage_id ORDER BY wins DESC, maps_won - maps_lost DESC) AS standing,
       bool_or(stage_type = 'bracket') OVER (PARTITION BY tournament_id, fk_team) AS in_playoffs
FROM totals
