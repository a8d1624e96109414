WITH fates AS (
    SELECT CASE WHEN fk_region IS NULL THEN 1
                WHEN (stage_type IN ('regular_season', 'bracket')) IS NOT TRUE THEN 2
                WHEN fk_player IS NULL THEN 3
                WHEN complete IS NOT TRUE THEN 4
                ELSE 5 END AS falls_at
    FROM wide
)
SELECT step::BIGINT AS step, reason,
       (SELECT count(*) FROM fates WHERE falls_at >= steps.step) AS rows_in,
       (SELECT count(*) FROM fates WHERE falls_at = steps.step) AS rows_dropped,
       (SELECT count(*) FROM fates WHERE falls_at > steps.step) AS rows_out
FROM (
    VALUES (1, 'region not in scope'), (2, 'phase type not in scope'), (3, 'null person_id'),
           (4, 'incomplete map')
) AS steps(step, reason)
