SELECT msg_partition, msg_offset, m.host, m.ts, count(landed_at) AS match_count, min(landed_at) AS first_landed_at
FROM decoded m LEFT JOIN samples s
    ON s.host IS NOT DISTINCT FROM m.host AND s.ts = m.ts
    AND landed_at >= broker_ts - INTERVAL 10 MINUTE AND landed_at <= broker_ts + INTERVAL 10 MINUTE
WHERE topic = 'system-metrics' AND m.ts IS NOT NULL
GROUP BY ALL
