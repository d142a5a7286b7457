"""DuckDB reference implementations of corpus queries, used to cross-check results in tests."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1),
        lambda start: array_to_string(words[start:start + 12], ' '))) AS phrase
    FROM split WHERE NOT is_document AND len(words) > 0
), document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda start: array_to_string(words[start:start + size - 1], ' '))) AS phrase
    FROM split JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    WHERE is_document
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (size, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE is_document
"""
