"""Brute-force DuckDB reference SQL for the exact queries in ``queries.vectors``."""

_NONZERO_VECTORS_CTE = """directed AS MATERIALIZED (
    SELECT word, vector::DOUBLE[] AS vector FROM word_vectors WHERE list_min(vector) < 0 OR list_max(vector) > 0)"""

# Round so that vectors with the same direction tie despite floating-point error in their cosine similarities.
_COSINE_EXPR = "round(list_cosine_similarity(one.vector, other.vector), 12)"
_GENRES = "('fiction', 'fantasy', 'romance', 'religion', 'history')"


def _nearest_neighbours_sql(condition: str, vectors_table: str = "directed") -> str:
    return f"""(
    SELECT word, generate_subscripts(best, 1)::INTEGER AS place, unnest(best).neighbour AS neighbour,
        -unnest(best).apart AS cosine
    FROM (
        SELECT one.word, min({{'apart': -{_COSINE_EXPR}, 'neighbour': other.word}}, 5) AS best
        FROM {vectors_table} AS one JOIN {vectors_table} AS other ON one.word <> other.word WHERE {condition} GROUP BY one.word))"""


EMBEDDING_TABLE_SQL = """
SELECT word, word_index, vector, count(*) OVER () AS vocabulary_size, len(vector)::INTEGER AS vector_size
FROM word_vectors"""

SIMILAR_WORDS_SQL = f"""
WITH {_NONZERO_VECTORS_CTE}
SELECT word AS probe, place, neighbour AS word, (1 + cosine) / 2 / 1.000001 AS score
FROM {_nearest_neighbours_sql(f"one.word IN {_GENRES}")}"""

WORD_ANALOGIES_SQL = f"""
WITH {_NONZERO_VECTORS_CTE},
terms AS (
    SELECT probe_id, unnest(positive_words) AS term, true AS wanted FROM word_probes
    UNION ALL SELECT probe_id, unnest(negative_words), false FROM word_probes),
answerable AS (
    SELECT probe_id FROM terms LEFT JOIN directed ON word = term
    GROUP BY probe_id HAVING bool_or(wanted) AND count(word) = count(*)),
similarities AS (
    SELECT one.word AS term, other.word, (1 + {_COSINE_EXPR}) / 2 AS similarity
    FROM directed AS one, directed AS other WHERE one.word IN (SELECT term FROM terms)),
scores AS (
    SELECT probe_id, word,
        product(similarity) FILTER (wanted) / (coalesce(product(similarity) FILTER (NOT wanted), 1) + 0.000001) AS score
    FROM terms JOIN answerable USING (probe_id) JOIN similarities USING (term)
    GROUP BY probe_id, word HAVING NOT bool_or(term = word))
SELECT probe_id, (row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, word))::INTEGER AS place, word, score
FROM scores QUALIFY place <= 5"""

ALL_WORD_NEIGHBOURS_SQL = (
    f"WITH {_NONZERO_VECTORS_CTE} SELECT * FROM {_nearest_neighbours_sql('true')}"
)

NEIGHBOUR_AUDIT_SQL = f"""
WITH {_NONZERO_VECTORS_CTE},
train AS (SELECT * FROM token_reviews WHERE split = 'train'),
holders AS MATERIALIZED (SELECT DISTINCT review_id, unnest(review_body_clean) AS word FROM train),
held AS MATERIALIZED (
    SELECT * FROM directed JOIN (SELECT word, count(*) AS reviews FROM holders GROUP BY word) USING (word)),
pairs AS (
    SELECT nearest.word, place, neighbour, count(*) AS own, count(other.word) AS shared
    FROM {_nearest_neighbours_sql("true", "held")} AS nearest
    JOIN holders AS one ON one.word = nearest.word
    LEFT JOIN holders AS other ON other.word = neighbour AND other.review_id = one.review_id
    GROUP BY ALL),
judged AS (
    SELECT pairs.word, list(shared ORDER BY place) AS shared_reviews,
        count(*) FILTER (shared >= 3 AND shared * (SELECT count(*) FROM train) >= 2 * own * reviews) AS related
    FROM pairs JOIN held ON held.word = neighbour GROUP BY pairs.word)
SELECT word, reviews, coalesce(shared_reviews, []) AS shared_reviews, coalesce(related, 0)::INTEGER AS related,
    (SELECT sum(related) / sum(len(shared_reviews)) FROM judged) AS model_share
FROM held LEFT JOIN judged USING (word)"""
