SELECT site, date_trunc('minute', ts) + to_minutes(step) AS window_end,
    count(*) AS points_count, avg(ratio) AS avg_ratio_in_out
FROM samples LEFT JOIN samplers USING (host), range(11) steps(step)
WHERE ts <= window_end AND ts > window_end - INTERVAL 10 MINUTE
GROUP BY ALL
