SELECT ts::DATE AS sample_date, count(*) AS row_count, count(DISTINCT [host]) AS host_count,
    count(DISTINCT landed_at::DATE) AS load_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM all_samples
GROUP BY ALL
