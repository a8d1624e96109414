SELECT stage_id, count(*) AS n_rows,
       count(*) FILTER (week_number IS NULL) AS n_no_week,
       count(*) FILTER (week_number < 1) AS n_before_start,
       count(*) FILTER (match_start > stage_end) AS n_after_end,
       count(*) FILTER (match_start_date IS NULL AND scheduled_start IS NOT NULL) AS n_fallback,
       count(*) FILTER (match_start_date <> scheduled_start) AS n_date_drift,
       count(*) FILTER (
           floor((epoch_us(match_start_date) - epoch_us(stage_start)) // 86400000000 / 7)
           <> floor((epoch_us(scheduled_start) - epoch_us(stage_start)) // 86400000000 / 7)
       ) AS n_week_drift
FROM fact
GROUP BY ALL
