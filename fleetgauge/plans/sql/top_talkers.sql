SELECT sample_date,
    row_number() OVER (PARTITION BY sample_date ORDER BY total_mb DESC, host NULLS FIRST)::INT AS rank_no,
    host, in_mb, out_mb, total_mb
FROM (
    SELECT ts::DATE AS sample_date, host, round(sum(i.in_mb), 2) AS in_mb, round(sum(i.out_mb), 2) AS out_mb,
        round(sum(i.in_mb + i.out_mb), 2) AS total_mb
    FROM increases i GROUP BY ALL
)
QUALIFY rank_no <= 10
