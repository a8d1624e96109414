WITH aged AS (
    SELECT fk_player, match_id, row_number() OVER (
        PARTITION BY fk_player ORDER BY min(match_start) DESC NULLS LAST, match_id DESC
    ) AS age
    FROM fact GROUP BY fk_player, match_id
)
SELECT fk_player, max(age) AS n_matches, count(*) AS maps, sum(fantasy_score) AS total_score,
       avg(fantasy_score) AS avg_score, max(match_id) FILTER (age = 1) AS last_match_id
FROM fact JOIN aged USING (fk_player, match_id)
WHERE age <= 3
GROUP BY ALL
