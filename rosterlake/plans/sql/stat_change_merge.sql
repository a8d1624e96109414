SELECT * EXCLUDE change_id, change_id AS last_change_id FROM changed_stats
