SELECT 'system-metrics' AS topic, NULL::VARCHAR AS msg_key, host, message AS msg_value
FROM encoded WHERE origin = 'readings'
