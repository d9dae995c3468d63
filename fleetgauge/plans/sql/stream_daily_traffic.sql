WITH counters AS (
    SELECT host, ts, max(bytes_recv) AS recv, max(bytes_sent) AS sent
    FROM readings WHERE bytes_recv IS NOT NULL AND bytes_sent IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, recv - lag(recv, 1, recv) OVER w AS recv_step, sent - lag(sent, 1, sent) OVER w AS sent_step,
        recv_step < 0 OR sent_step < 0 AS rebooted
    FROM counters WINDOW w AS (PARTITION BY host ORDER BY ts)
)
SELECT host, ts::DATE AS sample_date, sum(if(rebooted, recv, recv_step))::BIGINT AS recv_bytes,
    sum(if(rebooted, sent, sent_step))::BIGINT AS sent_bytes, count(*) FILTER (rebooted) AS reboot_count
FROM steps
GROUP BY ALL
