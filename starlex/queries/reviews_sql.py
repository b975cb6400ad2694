"""DuckDB reference SQL for the queries in ``queries.reviews`` that involve no random sampling."""

from starlex.queries.text_sql import cleaned_reviews_sql

_CONTENT_COLUMNS = (
    "review_id, product_id, product_title, review_headline, review_body, star_rating"
)

# CTEs for the deduplicated export and for the reviews that remain active after all edits are applied.
EXPORTED_CTE = "exported AS (SELECT DISTINCT * FROM raw_reviews)"
EDITED_CTE = f"""edited AS (
    SELECT DISTINCT {_CONTENT_COLUMNS}, NULL::BIGINT AS edit_id FROM raw_reviews ANTI JOIN review_edits USING (review_id)
    UNION ALL
    SELECT {_CONTENT_COLUMNS}, edit_id FROM review_edits
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT withdrawn)"""

SCAN_REVIEWS_SQL = "SELECT * FROM raw_reviews"

SELECT_REVIEW_COLUMNS_SQL = f"SELECT {_CONTENT_COLUMNS} FROM raw_reviews"

VALIDATE_REVIEWS_SQL = r"""
SELECT review_id, count(*) AS copies, CASE
    WHEN star_rating IS NULL THEN 'no_rating'
    WHEN star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
    WHEN review_headline IS NULL THEN 'no_headline'
    WHEN review_body IS NULL THEN 'no_body'
    WHEN regexp_full_match(review_headline || review_body, '[ \x09-\x0D]*') THEN 'blank_text' END AS problem
FROM raw_reviews GROUP BY ALL"""

WRITE_SPLITS_SQL = """
SELECT review_id, product_id, product_title, review_body_clean, star_rating, split FROM token_reviews"""

READ_SPLIT_SQL = f"{WRITE_SPLITS_SQL} WHERE split = 'train'"

MERGE_REVIEW_EDITS_SQL = f"""
WITH {EDITED_CTE}
SELECT review_id, product_id, product_title, review_body_clean, star_rating, edit_id FROM {cleaned_reviews_sql("edited")}"""
