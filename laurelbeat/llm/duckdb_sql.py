"""Independent DuckDB reference queries for the text operator outputs that can be expressed in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), words AS (
    SELECT row_no, id, is_item, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM runs doc JOIN runs item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE NOT doc.is_item AND item.is_item AND len(item.run) = least(item.n_words, 10)
), leaks AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (row_no)
WHERE NOT is_item
"""

QUALITY_METRICS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), runs AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), recurring AS (
    SELECT row_no, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS covered
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS place FROM recurring) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""
