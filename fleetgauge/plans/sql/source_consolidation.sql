WITH copies AS (
    SELECT 1 AS place, * FROM samples
    UNION ALL BY NAME SELECT 2 AS place, * FROM decoded WHERE topic = 'system-metrics'
    UNION ALL BY NAME SELECT 3 AS place, * FROM decoded WHERE file_path IS NOT NULL
    UNION ALL BY NAME SELECT 4 AS place, * FROM warehouse_samples
)
SELECT host, ts, max(COLUMNS('^(cpu|ram|disk|net)_')),
    ['table', 'topic', 'staging', 'warehouse'][place] AS best_source,
    (count(*) OVER (PARTITION BY host, ts))::INT AS source_count
FROM copies WHERE ts IS NOT NULL
GROUP BY host, ts, place
QUALIFY place = min(place) OVER (PARTITION BY host, ts)
