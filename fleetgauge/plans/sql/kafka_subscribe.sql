SELECT topic, msg_partition, msg_offset, broker_ts, host, msg_value FROM metric_messages WHERE topic = 'system-metrics'
