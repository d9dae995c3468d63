SELECT coalesce(r.host, s.host) AS host, s.host IS NOT NULL AS listed, last_ts,
    epoch_us(max(last_ts) OVER ()) - epoch_us(last_ts) AS silent_us,
    CASE WHEN silent_us IS NULL THEN 'never_seen' WHEN silent_us < 600000000 THEN 'live' ELSE 'silent' END AS host_state
FROM (SELECT host, max(ts) AS last_ts FROM samples GROUP BY host) r FULL JOIN samplers s ON s.host = r.host
