WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT place, start,
           string_agg(word, ' ') OVER (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS run
    FROM (SELECT place, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
), mentions AS (
    SELECT place, start, CASE
        WHEN run = 'under the mit license ' THEN 'mit'
        WHEN run = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(run, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM runs
), found AS (
    SELECT place, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM mentions WHERE label IS NOT NULL GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (place)
