"""DuckDB reference SQL for ``queries.scores``."""

# Deduplicated scores with a valid rating and a finite prediction.
VALID_SCORES_CTE = """usable AS (
    SELECT DISTINCT *, (star_rating - prediction) ** 2 AS squared_error FROM score_log
    WHERE star_rating BETWEEN 1 AND 5 AND isfinite(prediction))"""

RATING_MSE_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, count(squared_error) AS scores, count(*) - scores AS skipped, avg(squared_error) AS mse,
    var_pop(star_rating) AS baseline_mse
FROM (SELECT DISTINCT score_id, model_name FROM score_log) LEFT JOIN usable USING (score_id, model_name)
GROUP BY model_name"""

ROUNDED_RATING_MSE_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, count(*) AS scores, avg((star_rating - round_even(prediction, 0)) ** 2) AS rounded_mse,
    avg((star_rating = round_even(prediction, 0))::INTEGER) AS hit_share
FROM usable GROUP BY model_name"""

RATING_CONFUSION_SQL = f"""
WITH {VALID_SCORES_CTE},
stars AS (SELECT unnest([1, 2, 3, 4, 5]) AS value),
cells AS (
    SELECT model_name, given.value AS star_rating, predicted.value AS predicted_stars
    FROM (SELECT DISTINCT model_name FROM usable), stars AS given, stars AS predicted)
SELECT model_name, star_rating, predicted_stars, count(score_id) AS scores,
    count(score_id) / nullif(sum(count(score_id)) OVER (PARTITION BY model_name, star_rating), 0) AS share
FROM cells
LEFT JOIN (SELECT *, round_even(least(greatest(prediction, 1), 5), 0)::INTEGER AS predicted_stars FROM usable)
USING (model_name, star_rating, predicted_stars)
GROUP BY model_name, star_rating, predicted_stars"""

PRODUCT_RATING_ERRORS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, product_id, count(*) AS scores, count(DISTINCT review_id) AS reviews,
    avg(star_rating) AS mean_rating, avg(prediction) AS mean_prediction, avg(squared_error) AS mse
FROM usable JOIN (SELECT DISTINCT review_id, product_id FROM raw_reviews) USING (review_id)
GROUP BY model_name, product_id"""

RATING_TEXT_MISMATCHES_SQL = f"""
WITH {VALID_SCORES_CTE},
newest AS (
    SELECT *, abs(star_rating - prediction) AS gap FROM usable
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY gap DESC, review_id))::INTEGER AS place,
    review_id, review_headline, star_rating, prediction, gap
FROM newest JOIN (SELECT DISTINCT review_id, product_id, review_headline FROM raw_reviews) USING (review_id)
WHERE gap >= 2 QUALIFY place <= 3"""
