SELECT topic, msg_partition, msg_offset, host, broker_ts,
    if(regexp_full_match(coalesce(hex(msg_value), ''), '(20|09|0D|0A)*'), 'empty', 'malformed') AS reason,
    coalesce(octet_length(msg_value), 0) AS size_bytes
FROM records ANTI JOIN decoded USING (topic, msg_partition, msg_offset)
