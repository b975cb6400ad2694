"""DuckDB reference SQL for the exact queries in ``queries.sequences``."""

_SEQUENCES_CTE = "sequences AS (SELECT *, coalesce(review_body_clean, ['']) AS tokens FROM token_reviews)"

_ENCODED_CTE = f"""{_SEQUENCES_CTE},
encoded AS (
    SELECT review_id, split, coalesce(ids, []) AS ids, coalesce(unknown_tokens, 0)::INTEGER AS unknown_tokens
    FROM sequences LEFT JOIN (
        SELECT review_id, list(coalesce(word_index, 0) ORDER BY place) AS ids,
            count(*) - count(word_index) AS unknown_tokens
        FROM (SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM sequences)
        LEFT JOIN word_vectors USING (word) GROUP BY review_id) USING (review_id))"""

_VECTOR_VALUES_SUBQUERY = """(
    SELECT word, word_index, unnest(vector)::DOUBLE AS value, generate_subscripts(vector, 1) AS axis
    FROM word_vectors)"""

CORPUS_AND_LABELS_SQL = f"""
WITH {_SEQUENCES_CTE} SELECT review_id, tokens, star_rating::DOUBLE AS label FROM sequences WHERE split = 'train'"""

SEQUENCE_WIDTH_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT count(*) AS reviews, max(len(tokens))::INTEGER AS longest, longest // 4 AS width
FROM sequences WHERE split = 'train'"""

WIDTH_TRADEOFF_SQL = f"""
WITH {_SEQUENCES_CTE}
SELECT width_percent, split, width, count(*) FILTER (len(tokens) > width) AS cut_reviews,
    sum(least(len(tokens), width))::BIGINT AS kept_tokens, sum(greatest(len(tokens) - width, 0))::BIGINT AS lost_tokens,
    sum(greatest(width - len(tokens), 0))::BIGINT AS padding_cells
FROM sequences, (
    SELECT width_percent, coalesce(longest, 0) * width_percent // 100 AS width
    FROM (SELECT longest FROM ({SEQUENCE_WIDTH_SQL})), (VALUES (1), (5), (10), (25), (100)) AS percents (width_percent))
GROUP BY width_percent, split, width"""

TOKENS_TO_IDS_SQL = (
    f"WITH {_ENCODED_CTE} SELECT review_id, ids, unknown_tokens FROM encoded"
)

PAD_SEQUENCES_SQL = f"""
WITH {_ENCODED_CTE}
SELECT review_id, split, list_resize(encoded.ids, width, 0) AS ids,
    least(len(encoded.ids), width)::INTEGER AS used_length
FROM encoded, (SELECT coalesce(width, 0) AS width FROM ({SEQUENCE_WIDTH_SQL}))"""

EMBED_SEQUENCES_SQL = f"""
WITH {_ENCODED_CTE},
cells AS (
    SELECT review_id, unnest(list_resize(ids, width, 0)) AS word_index, unnest(range(width)) AS place
    FROM encoded, (SELECT width FROM rating_models WHERE model_name = 'plain')),
lengths AS (SELECT word_index, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM word_vectors),
norms AS (
    SELECT review_id, list(norm ORDER BY place) AS position_norms
    FROM cells JOIN lengths USING (word_index) GROUP BY 1),
totals AS (
    SELECT review_id, axis, sum(uses * value) AS total
    FROM (SELECT review_id, word_index, count(*) AS uses FROM cells GROUP BY ALL)
    JOIN {_VECTOR_VALUES_SUBQUERY} USING (word_index)
    GROUP BY ALL)
SELECT review_id, position_norms, vector_sum
FROM norms JOIN (SELECT review_id, list(total ORDER BY axis) AS vector_sum FROM totals GROUP BY 1) USING (review_id)"""

REVIEW_VECTORS_SQL = f"""
WITH means AS (
    SELECT review_id, axis, count(*) AS known, avg(value) AS mean
    FROM (SELECT review_id, unnest(review_body_clean) AS word FROM token_reviews) JOIN {_VECTOR_VALUES_SUBQUERY} USING (word)
    GROUP BY ALL)
SELECT review_id, coalesce(known, 0)::INTEGER AS known_tokens, vector
FROM token_reviews
LEFT JOIN (SELECT review_id, known, list(mean ORDER BY axis) AS vector FROM means GROUP BY ALL) USING (review_id)"""
