"""DuckDB equivalents of the results in ``queries`` that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

TEXT_STATISTICS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT row, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts)
    WINDOW along AS (PARTITION BY row ORDER BY start)
    QUALIFY three IS NOT NULL
), repeated AS (
    SELECT row, count(DISTINCT start + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, three) > 1), range(3) AS shifts(shift)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (row)
"""
