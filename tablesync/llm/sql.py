"""DuckDB reference SQL for testing the parts of the query results that can be compared exactly."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

STORED_SIZES = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"

TEXT_COUNTS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start : start + 4]) AS copies
    FROM words, unnest(range(1, len(words) - 3)) AS starts (start)
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(5) AS steps (step) WHERE copies > 1 GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM words, unnest(string_split(text, chr(10))) AS parts (line)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM words LEFT JOIN lines USING (doc_id) LEFT JOIN repeated USING (doc_id)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts
"""

SOURCE_SIZES = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size,
       (sum(len(words)) OVER (PARTITION BY source))::BIGINT AS source_size
FROM words
"""
