SELECT table_name, table_name || if(is_fact, '', '.parquet') AS path, n_rows,
       if(is_fact, (SELECT count(DISTINCT (region, tournament_id)) FROM fact), NULL) AS n_partitions
FROM (SELECT *, starts_with(table_name, 'fact') AS is_fact FROM table_sizes)
