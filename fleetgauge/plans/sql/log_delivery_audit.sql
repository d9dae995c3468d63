SELECT l.host, count(*) AS logged_count, count(*) FILTER (s.second IS NULL) AS missing_count,
    min(header_ts) FILTER (s.second IS NULL) AS first_missing_ts,
    max(header_ts) FILTER (s.second IS NULL) AS last_missing_ts
FROM (SELECT DISTINCT host, header_ts FROM log_lines WHERE header_ts IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT host, date_trunc('second', ts) AS second FROM samples) s
    ON s.host IS NOT DISTINCT FROM l.host AND s.second = header_ts
GROUP BY l.host
