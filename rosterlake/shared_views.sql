WITH
scoped_matches AS (
    SELECT m.*, p.tournament_id, t.region
    FROM tournament_match m
    JOIN tournament_phase p ON p.id = m.tournament_phase_id
    JOIN tournament t ON t.id = p.tournament_id
    WHERE t.region IN ('NA', 'EMEA', 'korea') AND p.type IN ('regular_season', 'bracket')
),
contests AS (SELECT * FROM scoped_matches WHERE team1_id <> team2_id),
decided_contests AS (SELECT * FROM contests WHERE winning_team_id IN (team1_id, team2_id)),

last_stat_change AS (SELECT DISTINCT ON (id) * FROM stat_change ORDER BY id, change_id DESC),
last_map_change AS (SELECT DISTINCT ON (id) * FROM match_map_change ORDER BY id, change_id DESC),
changed_stats AS (
    SELECT * FROM player_map_stats ANTI JOIN stat_change USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM last_stat_change WHERE op <> 'delete'
),
changed_maps AS (
    SELECT * FROM match_map ANTI JOIN match_map_change USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM last_map_change WHERE op <> 'delete'
),

-- Stat rows in their context, once as in the snapshot and once with the change logs applied.
dated_stats AS NOT MATERIALIZED (
    SELECT
        era, s.id AS pms_id, s.match_map_id, s.role, s.match_start_date,
        s.person_id AS fk_player, s.team_id AS fk_team, s.cached_fantasy_score AS fantasy_score,
        s.eliminations, s.assists, s.deaths,
        s.damage_dealt AS damage, s.healing_done AS healing, s.damage_mitigated AS mitigated,
        g.match_id, g.map_id AS fk_map, g.complete, m.start_date AS scheduled_start,
        m.tournament_phase_id AS stage_id, p.name AS stage_name, p.type AS stage_type,
        p.start_date AS stage_start, p.end_date AS stage_end, p.tournament_id, t.region, t.tier,
        coalesce(s.match_start_date, m.start_date) AS match_start,
        floor((epoch_us(match_start) - epoch_us(p.start_date)) // 86400000000 / 7)::BIGINT + 1
            AS week_number,
        if(s.team_id = m.team1_id, m.team2_id, m.team1_id) AS fk_opponent,
        if(s.team_id = m.team1_id, g.team1_ban_id, g.team2_ban_id) AS fk_team_ban,
        if(s.team_id = m.team1_id, g.team2_ban_id, g.team1_ban_id) AS fk_opponent_ban,
        g.winning_team_id = s.team_id AS map_win,
        m.winning_team_id = s.team_id AS match_win,
        list_position(['NA', 'EMEA', 'korea'], t.region)::BIGINT AS fk_region
    FROM (
        SELECT 'snapshot' AS era, * FROM player_map_stats
        UNION ALL BY NAME SELECT 'changed' AS era, * FROM changed_stats
    ) s
    LEFT JOIN (
        SELECT 'snapshot' AS map_era, * FROM match_map
        UNION ALL BY NAME SELECT 'changed' AS map_era, * FROM changed_maps
    ) g ON g.id = s.match_map_id AND map_era = era
    LEFT JOIN tournament_match m ON m.id = g.match_id
    LEFT JOIN tournament_phase p ON p.id = m.tournament_phase_id
    LEFT JOIN tournament t ON t.id = p.tournament_id
),
wide AS (SELECT * FROM dated_stats WHERE era = 'snapshot'),
eligible AS NOT MATERIALIZED (
    SELECT * FROM dated_stats
    WHERE stage_type IN ('regular_season', 'bracket') AND fk_player IS NOT NULL
),
any_region_fact AS (SELECT * FROM eligible WHERE era = 'snapshot'),
fact AS (SELECT * FROM any_region_fact WHERE fk_region IS NOT NULL),
complete_fact AS (SELECT * FROM fact WHERE complete),
changed_fact AS (
    SELECT * FROM eligible WHERE era = 'changed' AND fk_region IS NOT NULL AND complete
),
weeks AS (
    SELECT *, row_number() OVER (ORDER BY stage_id, week_number) AS fk_time
    FROM (SELECT DISTINCT stage_id, week_number FROM fact WHERE week_number IS NOT NULL)
),
players AS (SELECT id AS fk_player, alias AS player_name FROM person WHERE job = 'player'),
team_results AS (
    SELECT DISTINCT region, fk_team, fk_opponent, match_id, match_win
    FROM fact WHERE fk_team IS NOT NULL
),
win_rates AS (
    SELECT region, fk_team, avg(match_win::INT) AS win_rate FROM team_results GROUP BY ALL
),
holding_prices AS (
    SELECT person_id AS fk_player, stage_id, week_number, price, published_at
    FROM player_price
    WHERE COLUMNS(* EXCLUDE published_at) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY person_id, stage_id, week_number
        ORDER BY published_at DESC NULLS LAST, price DESC
    )
),
table_sizes AS (
    SELECT 'dim_region' AS table_name, 3::BIGINT AS n_rows
    UNION ALL SELECT 'dim_player', count(*) FROM players
    UNION ALL SELECT 'dim_team', count(*) FROM team
    UNION ALL SELECT 'dim_gamemap', count(*) FROM game_map
    UNION ALL SELECT 'dim_hero', count(*) FROM game_hero
    UNION ALL SELECT 'dim_time', count(*) FROM weeks
    UNION ALL SELECT 'fact_player_map_stats', count(*) FROM fact
)
