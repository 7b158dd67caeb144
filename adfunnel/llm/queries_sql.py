"""DuckDB reference implementations of selected corpus queries, used by the tests to compute expected results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), phrases AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM following, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
