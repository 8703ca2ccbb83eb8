"""Brute-force DuckDB reference queries for :mod:`coopwatch.llm.queries`, intended for small tables with unique ids."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

WORDS_OUTSIDE_REPEATS = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    starts AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
    marked AS (
        SELECT doc_id, word, place,
               bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

JACCARD_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', words[k], words[k + 1], words[k + 2], words[k + 3]) AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS k FROM texts WHERE len(words) > 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reached AS (
        SELECT doc_id, doc_id AS target FROM texts
        UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
    SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
