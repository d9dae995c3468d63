SELECT host, sample_date, sum(held) / 1e6 AS covered_s, sum(if(prev_cpu > 80, held, 0)) / 1e6 AS busy_s,
    sum(prev_cpu * held) / sum(held) AS avg_cpu
FROM (
    SELECT *, prev_ts::DATE + step::INT AS sample_date,
        epoch_us(least(ts, prev_ts + INTERVAL 10 MINUTE, (sample_date + 1)::TIMESTAMP))
            - epoch_us(greatest(prev_ts, sample_date::TIMESTAMP)) AS held
    FROM cpu_points, range(2) steps(step)
)
WHERE held > 0
GROUP BY ALL
