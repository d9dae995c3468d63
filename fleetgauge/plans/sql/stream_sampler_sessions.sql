WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 15 MINUTE AS after_pause FROM samples
)
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count, avg(cpu_load_percent) AS avg_cpu
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY ts) AS session_no FROM paused)
GROUP BY host, session_no
