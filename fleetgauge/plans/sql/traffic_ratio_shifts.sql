SELECT *, median(slot_ratio) OVER (PARTITION BY host) AS usual_ratio
FROM (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_start, sum(in_mb) / sum(out_mb) AS slot_ratio
    FROM increases WHERE elapsed_us <= 600000000
    GROUP BY ALL HAVING sum(in_mb) > 0 AND sum(out_mb) > 0
)
QUALIFY round(slot_ratio / usual_ratio, 4) NOT BETWEEN 0.25 AND 4
