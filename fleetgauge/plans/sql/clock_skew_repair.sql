WITH arrivals AS (
    SELECT host, ts, min(landed_at) AS first_landed_at, epoch_us(first_landed_at) - epoch_us(ts) AS lag
    FROM samples GROUP BY host, ts
), offsets AS (
    SELECT host, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS offset_us FROM arrivals GROUP BY host
), judged AS (
    SELECT s.*, offset_us, first_landed_at,
        CASE WHEN s.ts IS NULL THEN 'no_time'
            WHEN lag - offset_us BETWEEN -600000000 AND 86400000000 THEN 'shifted'
            ELSE 'implausible' END AS repair_kind
    FROM all_samples s
    LEFT JOIN offsets o ON o.host IS NOT DISTINCT FROM s.host
    LEFT JOIN arrivals a ON a.host IS NOT DISTINCT FROM s.host AND a.ts = s.ts
)
SELECT host, ts_text, landed_at, offset_us,
    CASE repair_kind WHEN 'shifted' THEN ts + to_microseconds(offset_us)
        WHEN 'implausible' THEN first_landed_at ELSE landed_at END AS corrected_ts,
    repair_kind
FROM judged
