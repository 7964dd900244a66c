"""Brute-force DuckDB SQL reference queries for the corpus jobs that have exact results."""


def _shingles_sql(table: str, key_col: str, text_expr: str) -> str:
    """Build a subquery of each row's distinct five-word shingles. A shorter, non-empty text is a single shingle."""
    return rf"""(SELECT DISTINCT {key_col}, unnest([array_to_string(words[n:n + 4], ' ')
            FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM (SELECT {key_col}, regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+') AS words FROM {table})
        WHERE len(words) > 0)"""


_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_TEXT = (
    r"regexp_replace(lower(text), '[^\p{L}\p{M}\p{N}\x20\x09-\x0D]', '', 'g')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM {_shingles_sql("documents", "doc_id", _ASCII_LOWER)}),
links AS MATERIALIZED (SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id, size"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM {_shingles_sql("benchmark", "item_id", _NORMALIZED_TEXT)}),
leaks AS (SELECT doc_id, item_id, count(*) / size AS share
    FROM {_shingles_sql("documents", "doc_id", _NORMALIZED_TEXT)} JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 2 * count(*) >= size)
SELECT doc_id, count(share) > 0 AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""
