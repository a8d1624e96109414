WITH RECURSIVE links AS (
    SELECT region, team1_id AS fk_team, team2_id AS other FROM decided_contests
    UNION SELECT region, team2_id, team1_id FROM decided_contests
),
reached AS (
    SELECT region, fk_team, fk_team AS origin FROM links
    UNION
    SELECT region, other, origin FROM reached JOIN links USING (region, fk_team)
    WHERE origin < other
),
teams AS (SELECT region, fk_team, min(origin) AS component_id FROM reached GROUP BY ALL),
hosted AS (SELECT region, team1_id AS fk_team, count(*) AS n FROM decided_contests GROUP BY ALL)
SELECT region, fk_team, component_id, count(*) OVER component AS n_teams,
       (sum(n) OVER component)::BIGINT AS n_matches
FROM teams LEFT JOIN hosted USING (region, fk_team)
WINDOW component AS (PARTITION BY region, component_id)
