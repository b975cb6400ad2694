"""DuckDB reference SQL for the exact queries in ``queries.vocabulary``."""

from starlex.queries.reviews_sql import EDITED_CTE, EXPORTED_CTE
from starlex.queries.text_sql import cleaned_reviews_sql


def _words(relation: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (review_body_clean), unnest(review_body_clean) AS word,
            generate_subscripts(review_body_clean, 1) AS place
        FROM {relation})
    WHERE word <> '')"""


_TRAINING_COUNTS_SUBQUERY = f"""(
    SELECT word, count(*) AS occurrences FROM {_words("token_reviews")} WHERE split = 'train' GROUP BY word)"""

BUILD_VOCABULARY_SQL = f"""
SELECT word, occurrences, row_number() OVER (ORDER BY occurrences DESC, word) - 1 AS word_index
FROM {_TRAINING_COUNTS_SUBQUERY} WHERE occurrences >= 5"""

VOCABULARY_COVERAGE_SQL = f"""
WITH counts AS {_TRAINING_COUNTS_SUBQUERY},
marked AS (
    SELECT min_count, split, review_id, word, word IS NOT NULL AND coalesce(occurrences, 0) < min_count AS unknown
    FROM (SELECT DISTINCT split FROM token_reviews)
    LEFT JOIN {_words("token_reviews")} USING (split)
    LEFT JOIN counts USING (word), (VALUES (1), (5), (15)) AS limits (min_count))
SELECT min_count, split, (SELECT count(*) FROM counts WHERE occurrences >= min_count) AS vocabulary_size,
    count(word) AS tokens, count(*) FILTER (unknown) AS unknown_tokens,
    count(DISTINCT word) FILTER (unknown) AS unknown_words,
    count(DISTINCT review_id) FILTER (unknown) AS affected_reviews
FROM marked GROUP BY min_count, split"""

VOCABULARY_AFTER_EDITS_SQL = f"""
WITH {EXPORTED_CTE}, {EDITED_CTE},
old_counts AS (SELECT word, count(*) AS old_count FROM {_words(cleaned_reviews_sql("exported"))} GROUP BY word),
new_counts AS (SELECT word, count(*) AS new_count FROM {_words(cleaned_reviews_sql("edited"))} GROUP BY word)
SELECT word, coalesce(old_count, 0) AS old_occurrences, coalesce(new_count, 0) AS new_occurrences,
    CASE WHEN old_occurrences >= 5 AND new_occurrences >= 5 THEN 'stays' WHEN new_occurrences >= 5 THEN 'enters'
         WHEN old_occurrences >= 5 THEN 'leaves' ELSE 'rare' END AS status
FROM old_counts FULL JOIN new_counts USING (word)
WHERE old_occurrences <> new_occurrences"""

UNKNOWN_WORDS_BY_MONTH_SQL = f"""
WITH {EXPORTED_CTE},
dated AS MATERIALIZED (
    SELECT date_trunc('month', review_date)::DATE AS review_month, review_body_clean
    FROM {cleaned_reviews_sql("exported")} WHERE review_date IS NOT NULL),
counts AS (
    SELECT review_month, word, count(*) AS uses, word NOT IN (SELECT word FROM word_vectors) AS unknown
    FROM {_words("dated")} GROUP BY review_month, word)
SELECT review_month, reviews, coalesce(sum(uses), 0)::BIGINT AS tokens,
    coalesce(sum(uses) FILTER (unknown), 0)::BIGINT AS unknown_tokens,
    unknown_tokens / nullif(tokens, 0) AS unknown_share,
    first(word ORDER BY uses DESC, word) FILTER (unknown) AS top_unknown_word
FROM (SELECT review_month, count(*) AS reviews FROM dated GROUP BY 1) LEFT JOIN counts USING (review_month)
GROUP BY review_month, reviews"""

CONTEXT_PAIRS_SQL = f"""
WITH kept AS (
    SELECT review_id, word, row_number() OVER (PARTITION BY review_id ORDER BY place) AS place
    FROM {_words("token_reviews")} JOIN {_TRAINING_COUNTS_SUBQUERY} USING (word)
    WHERE split = 'train' AND occurrences >= 15)
SELECT least(one.word, other.word) AS word_a, greatest(one.word, other.word) AS word_b, count(*) AS pairs,
    count(DISTINCT review_id) AS reviews
FROM (SELECT review_id, word, place + unnest([1, 2, 3, 4]) AS place FROM kept) AS one
JOIN kept AS other USING (review_id, place)
GROUP BY word_a, word_b"""

WORD_RATING_PROFILE_SQL = f"""
WITH rated AS (SELECT * FROM token_reviews WHERE split = 'train' AND star_rating BETWEEN 1 AND 5)
SELECT word, count(*) AS reviews,
    [{", ".join(f"count(*) FILTER (star_rating = {rating})" for rating in range(1, 6))}] AS rating_counts,
    avg(star_rating) AS mean_rating, avg(star_rating) / (SELECT avg(star_rating) FROM rated) AS rating_ratio
FROM (SELECT DISTINCT review_id, star_rating, word FROM {_words("rated")})
GROUP BY word HAVING count(*) >= 5"""
