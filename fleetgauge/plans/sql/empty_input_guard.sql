SELECT host, count(*) AS rows_loaded, count(ts) > 0 AS has_summary FROM all_samples GROUP BY host
