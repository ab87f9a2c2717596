"""Simple DuckDB SQL reference implementations of the text queries, intended for small tables with unique ids."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_SPACE_RUN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_RUN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_OUTER_SPACE = r"'^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$'"


def _build_ngrams_sql(
    table: str, id_column: str, text_expr: str, pattern: str, n: int
) -> str:
    """Build SQL with one row per word: ``id``, ``n_words``, position (``place``) and up to ``n`` words from there (``run``)."""
    return f"""
    SELECT *, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
    FROM (
        SELECT id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT {id_column} AS id, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table})
    )
"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE runs AS ({_build_ngrams_sql("documents", "doc_id", _LOWER_TEXT, _NON_SPACE_RUN, 5)}),
shingles AS (
    SELECT id, run, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, run FROM runs WHERE len(run) = least(n_words, 5))
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
paths AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM paths JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM paths LEFT JOIN (SELECT DISTINCT id, size FROM shingles) ON doc_id = id
GROUP BY ALL
"""

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS text
    FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents)
),
keyed AS (SELECT *, regexp_replace({_LOWER_TEXT}, {_OUTER_SPACE}, '', 'g') AS line_key FROM lines),
judged AS (
    SELECT *,
           length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS lost
    FROM keyed
    WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

CONTAMINATION = f"""
WITH runs AS ({_build_ngrams_sql("documents", "doc_id", _LOWER_TEXT, _ALPHANUMERIC_RUN, 13)}),
item_runs AS ({_build_ngrams_sql("benchmark", "item_id", _LOWER_TEXT, _ALPHANUMERIC_RUN, 13)}),
windows AS (SELECT DISTINCT id AS item_id, run AS words FROM item_runs WHERE len(run) = least(n_words, 13)),
passages AS (
    SELECT id, place, run[:width] AS words
    FROM runs JOIN (SELECT DISTINCT len(words) AS width FROM windows) ON width <= len(run)
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + len(words))) AS hit FROM passages JOIN windows USING (words))
    GROUP BY id
)
SELECT doc_id, len(regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_RUN})) AS n_words,
       coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM documents LEFT JOIN hits ON doc_id = id
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
),
records AS (SELECT *, strlen(payload) >= 1000 AND page_id < last_id AS revisits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
FROM records
"""

# Covers only the counts and base rules of quality_verdicts.
QUALITY_COUNTS = f"""
WITH runs AS ({_build_ngrams_sql("documents", "doc_id", _TEXT, _NON_SPACE_RUN, 8)}),
twins AS (SELECT id, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY id, run) > 1),
repeats AS (
    SELECT id, count(DISTINCT covered) AS repeated
    FROM (SELECT id, unnest(range(place, place + 8)) AS covered FROM twins)
    GROUP BY id
),
parts AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_NON_SPACE_RUN}) AS words,
           regexp_extract_all({_TEXT}, '[#*$%&|<>]') AS symbols,
           [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_NON_SPACE_RUN})] AS lines
    FROM documents
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN repeats ON doc_id = id
"""
