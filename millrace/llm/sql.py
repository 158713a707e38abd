"""DuckDB reference queries for testing the parts of the corpus jobs that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _runs(table: str, key: str, width: int) -> str:
    """Build SQL that unnests ``words`` with each position and its n-gram of up to ``width`` words."""
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place
        FROM {table})"""


BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT row_number() OVER () AS item, item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
windows AS (FROM ({_runs("items", "item", 10)}) WHERE len(run) = 10 OR place = 0),
tried AS (
    SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run
    FROM ({_runs("docs", "doc_id", 10)})),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, tried.place + unnest(range(len(run))) AS place
    FROM tried JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS ({_runs("docs", "doc_id", 35)}),
repeated AS (
    SELECT doc_id, place FROM places WHERE len(run) = 35
    QUALIFY count(*) OVER (PARTITION BY array_to_string(run, ' ')) > 1),
removed AS (SELECT DISTINCT doc_id, place + unnest(range(35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_COUNTS = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
repeated AS (
    FROM ({_runs("(SELECT doc_id, words FROM docs)", "doc_id", 3)}) WHERE len(run) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
places AS (SELECT doc_id, place + unnest(range(3)) AS place FROM repeated),
repeats AS (SELECT doc_id, count(DISTINCT place) AS covered FROM places GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
