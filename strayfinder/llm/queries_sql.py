"""DuckDB SQL equivalents of queries in :mod:`strayfinder.llm.queries`."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), texts AS MATERIALIZED (
    SELECT * FROM split
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, row_no, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT d.row_no, CAST(i.id AS VARCHAR) AS item, unnest(range(d.first, d.first + d.size)) AS word
    FROM runs d JOIN runs i ON d.run = i.run AND NOT d.is_item AND i.is_item
), totals AS (
    SELECT row_no, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
"""
