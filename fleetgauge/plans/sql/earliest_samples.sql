SELECT row_number() OVER (
        ORDER BY ts NULLS FIRST, host NULLS FIRST, net_in_total_mb NULLS FIRST, net_out_total_mb NULLS FIRST
    )::INT AS row_no,
    host, ts, net_in_total_mb, net_out_total_mb, ratio AS ratio_in_out
FROM all_samples
QUALIFY row_no <= 5
