SELECT site, count(*) AS slot_count,
    list(in_rate ORDER BY in_rate)[ceil(0.95 * count(*))::BIGINT] AS p95_in_mb_per_s,
    list(out_rate ORDER BY out_rate)[ceil(0.95 * count(*))::BIGINT] AS p95_out_mb_per_s
FROM (
    SELECT site, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, sum(in_mb) / 300 AS in_rate, sum(out_mb) / 300 AS out_rate
    FROM increases LEFT JOIN samplers USING (host)
    WHERE elapsed_us <= 600000000
    GROUP BY ALL
)
GROUP BY site
