WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS place, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, row_number() OVER (), item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, place, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT is_item, place, id, size, start,
           list(word) OVER (PARTITION BY is_item, place ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT is_item, place, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, len(run) AS width, array_to_string(run, ' ') AS spelled
    FROM runs WHERE is_item AND len(run) = least(size, 13)
), candidates AS (
    SELECT place, start, width, array_to_string(run[1:width], ' ') AS spelled
    FROM (SELECT place, start, run, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM runs WHERE NOT is_item)
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT place, item, unnest(range(start, start + width)) AS word FROM candidates JOIN windows USING (width, spelled))
    GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (place) WHERE NOT is_item
