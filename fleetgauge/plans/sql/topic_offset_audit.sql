SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS record_count, sum(reads - 1)::BIGINT AS reread_count, count(*) FILTER (skipped > 0) AS gap_count,
    coalesce(sum(skipped), 0)::BIGINT AS missing_count,
    count(*) FILTER (msg_value IS NOT NULL AND sending > 1) AS retry_count
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS skipped,
        row_number() OVER (PARTITION BY topic, host, msg_value ORDER BY broker_ts, msg_partition, msg_offset) AS sending
    FROM (SELECT *, count(*) AS reads FROM metric_messages GROUP BY ALL)
)
GROUP BY ALL
