SELECT *,
       dense_rank() OVER (PARTITION BY region ORDER BY win_rate DESC NULLS LAST) AS strength_rank,
       CASE WHEN win_rate >= 0.5 THEN 'strong' WHEN win_rate < 0.5 THEN 'weak' ELSE 'unrated' END
           AS tier
FROM win_rates
