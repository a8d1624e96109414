WITH tournaments AS (
    SELECT DISTINCT ON (id) * FROM (FROM tournament UNION ALL BY NAME FROM tournament_change)
    ORDER BY id, change_id DESC NULLS LAST
),
phases AS (
    SELECT DISTINCT ON (id) *
    FROM (FROM tournament_phase UNION ALL BY NAME FROM tournament_phase_change)
    ORDER BY id, change_id DESC NULLS LAST
),
fixtures AS (
    SELECT DISTINCT ON (id) *
    FROM (FROM tournament_match UNION ALL BY NAME FROM tournament_match_change)
    ORDER BY id, change_id DESC NULLS LAST
),
corrected AS (
    SELECT s.match_id, s.fk_team, t.region, p.tournament_id, p.id AS stage_id, p.name, p.type,
           if(s.fk_team = m.team1_id, m.team2_id, m.team1_id) AS fk_opponent,
           s.fk_team = m.winning_team_id AS match_win,
           floor(
               (epoch_us(coalesce(s.match_start_date, m.start_date)) - epoch_us(p.start_date))
               // 86400000000 / 7
           )::BIGINT + 1 AS week_number
    FROM wide s
    JOIN fixtures m ON m.id = s.match_id AND m.op IS DISTINCT FROM 'delete'
    JOIN phases p ON p.id = m.tournament_phase_id AND p.op IS DISTINCT FROM 'delete'
    JOIN tournaments t ON t.id = p.tournament_id AND t.op IS DISTINCT FROM 'delete'
    WHERE s.fk_player IS NOT NULL AND t.region IN ('NA', 'EMEA', 'korea')
      AND p.type IN ('regular_season', 'bracket')
),
numbered AS (
    SELECT stage_id, week_number,
           row_number() OVER (ORDER BY min(fk_time) NULLS LAST, stage_id, week_number) AS n
    FROM (FROM weeks UNION ALL BY NAME SELECT stage_id, week_number FROM corrected)
    WHERE week_number IS NOT NULL
    GROUP BY stage_id, week_number
)
SELECT match_id, fk_team, n AS fk_time, region, tournament_id, fk_opponent, match_win,
       count(*) AS n_rows, if(n > 0, stage_id, NULL) AS stage_id, week_number,
       if(n > 0, name, NULL) AS stage_name, if(n > 0, type, NULL) AS stage_type,
       if(n > 0, tournament_id, NULL) AS week_tournament_id,
       if(n > 0, list_position(['NA', 'EMEA', 'korea'], region), NULL)::BIGINT AS week_region
FROM corrected LEFT JOIN numbered USING (stage_id, week_number)
GROUP BY ALL
