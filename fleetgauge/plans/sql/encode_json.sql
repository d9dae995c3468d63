SELECT host, message AS msg_value FROM encoded WHERE origin = 'readings'
