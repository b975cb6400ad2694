"""DuckDB reference SQL for the final output of the streaming jobs in ``queries.streams``."""

from starlex.queries.scores_sql import VALID_SCORES_CTE
from starlex.queries.text_sql import cleaned_reviews_sql

LAST_EDITS_SQL = f"""
WITH last_edits AS (
    SELECT * FROM review_edits
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT review_id, edit_id, withdrawn, if(withdrawn, NULL, star_rating) AS star_rating,
    if(withdrawn, NULL, review_body_clean) AS review_body_clean
FROM {cleaned_reviews_sql("last_edits")}"""

FREQUENT_WORDS_SQL = """
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS reviews,
    word NOT IN (SELECT word FROM word_vectors) AS is_new
FROM (SELECT review_id, unnest(review_body_clean) AS word FROM token_reviews WHERE split = 'train')
WHERE word <> '' GROUP BY word HAVING count(*) >= 5"""

DAILY_MSE_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day, count(*) AS scores,
    avg(prediction) AS mean_prediction, avg(squared_error) AS mse
FROM usable GROUP BY model_name, score_day"""
