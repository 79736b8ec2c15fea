"""Brute-force DuckDB SQL equivalents of the corpus queries that have exact results."""


def _tokenise_sql(table: str, id_col: str, word_pattern: str) -> str:
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words_expr = f"regexp_extract_all(coalesce({lowercase_expr}, ''), '{word_pattern}')"
    return f"SELECT {id_col}, {words_expr} AS words FROM {table}"


_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
_PUNCTUATION_DELIMITED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS ({_tokenise_sql("documents", "doc_id", _WHITESPACE_DELIMITED_WORD)}),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(member) AS component_id,
       min(member) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS ({_tokenise_sql("documents", "doc_id", _PUNCTUATION_DELIMITED_WORD)}),
items AS ({_tokenise_sql("benchmark", "item_id", _PUNCTUATION_DELIMITED_WORD)}),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS n, unnest(
        [array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
    ) AS passage
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word, unnest(
        [array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
    ) AS passage
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + n)) AS word
    FROM stretches JOIN windows USING (passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
