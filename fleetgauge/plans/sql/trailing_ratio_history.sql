SELECT DISTINCT ON (ts) min(ts) OVER w AS window_start_ts, ts AS window_end_ts,
    count(*) OVER w AS points_count, avg(ratio) OVER w AS avg_ratio_in_out
FROM samples
WINDOW w AS (ORDER BY ts RANGE BETWEEN INTERVAL 599999999 MICROSECOND PRECEDING AND CURRENT ROW)
