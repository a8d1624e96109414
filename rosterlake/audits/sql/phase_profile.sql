SELECT type AS phase_type, name AS phase_name, count(id) AS n_phases,
       (type IN ('regular_season', 'bracket')) IS TRUE AS in_scope
FROM tournament_phase
FULL JOIN (VALUES ('bracket'), ('regular_season'), ('groups'), ('other')) AS known(type)
    USING (type)
GROUP BY ALL
