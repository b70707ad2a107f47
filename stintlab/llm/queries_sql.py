"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _ngrams_sql(table: str, key: str, word_pattern: str, size: int) -> str:
    """Build SQL for each text's ``size``-word n-grams, or one n-gram of all words if shorter."""
    return f"""
    SELECT {key}, least(len(words), {size}) AS size,
           unnest([array_to_string(words[i:i + {size - 1}], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - {size - 1}, 1))]) AS run
    FROM (SELECT {key}, regexp_extract_all({_LOWERED}, '{word_pattern}') AS words FROM {table})
    WHERE len(words) > 0"""


_NOT_SPACE = r"[^\x20\x09-\x0D]+"
NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("documents", "doc_id", _NOT_SPACE, 5)})
), sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (run) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAMINATION = f"""
WITH windows AS ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC, 13)}
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '{_ALPHANUMERIC}') AS words FROM documents
), runs AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words))) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words))]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256({_LOWERED}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWERED})
"""


def _matches_sql(
    rank: int, kind: str, pattern: str, group: int, min_length: int
) -> str:
    return f"""
    SELECT doc_id, {rank} AS rank, '{kind}' AS kind, stop - length(whole) AS start, stop FROM (
        SELECT *, sum(length(gap) + length(whole)) OVER (PARTITION BY doc_id ORDER BY place) AS stop
        FROM (
            SELECT doc_id, unnest(regexp_split_to_array(text, '{pattern}')) AS gap,
                   unnest(regexp_extract_all(text, '{pattern}')) AS whole,
                   unnest(regexp_extract_all(text, '{pattern}', {group})) AS value,
                   generate_subscripts(regexp_extract_all(text, '{pattern}'), 1) AS place
            FROM documents
        )
    ) WHERE length(value) >= {min_length}"""


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = f"""
WITH found AS (
    {_matches_sql(1, "assign", _ASSIGNMENT, 2, 6)}
    UNION ALL {_matches_sql(2, "access", "AKIA[A-Z0-9]+", 0, 20)}
    UNION ALL {_matches_sql(3, "hex", "[0-9a-f]+", 0, 24)}
)
SELECT doc_id, count(*) FILTER (rank = 1) AS n_assign, count(*) FILTER (rank = 2) AS n_access,
       count(*) FILTER (rank = 3) AS n_hex,
       sha256(coalesce(string_agg(concat_ws(':', kind, start, stop), ',' ORDER BY start, rank), ''))
           AS base_sha256
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
