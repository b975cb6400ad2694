"""DuckDB reference SQL for the queries in ``queries.sampling`` that involve no random sampling."""

RATING_BALANCE_SQL = """
SELECT split, star_rating, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
    count(*) FILTER (words = 0) AS empty_reviews, avg(words) AS mean_length, max(words)::INTEGER AS max_length
FROM (SELECT *, coalesce(len(list_filter(review_body_clean, lambda token: token <> '')), 0) AS words FROM token_reviews)
GROUP BY split, star_rating"""
