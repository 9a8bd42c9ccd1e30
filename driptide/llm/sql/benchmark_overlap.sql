WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark)),
words AS (
    SELECT number, doc_id, item_id, len(words) AS n,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
runs AS (
    SELECT *, list(word) OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
item_windows AS (
    SELECT item_id, run, len(run) AS width FROM runs
    WHERE doc_id IS NULL AND len(run) = least(n, 10)),
document_windows AS (
    SELECT doc_id, place, run[1:width] AS run
    FROM runs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
    WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM document_windows JOIN item_windows USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
