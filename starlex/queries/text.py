"""Queries for each text cleaning rule and the full pipeline. Duplicate rows are kept unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, lower

from starlex.functions import text as text_rules
from starlex.functions import tokens as token_rules
from starlex.functions.columns import TOKENS_COLUMN
from starlex.operators import cleaning
from starlex.queries import inputs
from starlex.runtime import repartition_if_small
from starlex.settings import CleaningSettings
from starlex.sources.lexicons import Lexicon, load_lexicon
from starlex.sources.tables import REVIEWS_SCHEMA, read_table, require_columns


def _read_text_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, sf_dir, "raw_reviews").select("review_id", *columns)
    )


def _select_expressions(df: DataFrame, **expressions: str) -> DataFrame:
    return df.select(
        "review_id", *(expr(sql).alias(name) for name, sql in expressions.items())
    )


def _tokenize_bodies(
    spark: SparkSession, sf_dir: str, lexicon: Lexicon | None = None
) -> DataFrame:
    ascii_folds = (lexicon or load_lexicon(spark, sf_dir, "ascii_folds")).ascii_folds
    tokens_expr = token_rules.tokenize(
        text_rules.ascii_fold("review_body", ascii_folds)
    )
    return _select_expressions(
        _read_text_columns(spark, sf_dir, "review_body"), tokens=tokens_expr
    )


def _count_dropped_tokens(df: DataFrame, filtered_tokens_expr: str) -> DataFrame:
    filtered_df = _select_expressions(
        df, kept=filtered_tokens_expr, before="array_size(tokens)"
    )
    return _select_expressions(
        filtered_df, tokens="kept", dropped="before - array_size(kept)"
    )


def join_headline_body(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each review's headline and body into one document, which is null if either is null."""
    return _select_expressions(
        read_table(spark, sf_dir, "raw_reviews"), document=cleaning.DOCUMENT_EXPR
    )


def html_to_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip HTML markup and decode entities in review bodies."""
    entities = load_lexicon(spark, sf_dir, "html_entities").html_entities
    return _select_expressions(
        _read_text_columns(spark, sf_dir, "review_body"),
        plain_text=text_rules.html_to_text("review_body", entities),
    )


def decode_escapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode backslash escapes in review bodies; bodies flagged as ``malformed`` are left unchanged."""
    bodies_df = _read_text_columns(spark, sf_dir, "review_body")
    decoded_df = _select_expressions(
        bodies_df,
        body="review_body",
        attempt=text_rules.try_decode_escapes("review_body"),
    )
    malformed_expr = "if(body IS NULL, NULL, attempt IS NULL)"
    return _select_expressions(
        decoded_df, decoded_text="coalesce(attempt, body)", malformed=malformed_expr
    )


def ascii_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transliterate review bodies to ASCII."""
    ascii_folds = load_lexicon(spark, sf_dir, "ascii_folds").ascii_folds
    return _select_expressions(
        _read_text_columns(spark, sf_dir, "review_body"),
        ascii_text=text_rules.ascii_fold("review_body", ascii_folds),
    )


def normalize_apostrophes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace typographic apostrophes in review bodies with ASCII apostrophes."""
    normalized_expr = text_rules.normalize_apostrophes("review_body")
    return _select_expressions(
        read_table(spark, sf_dir, "raw_reviews"), normalized_text=normalized_expr
    )


def expand_contractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize apostrophes and expand contractions in review bodies."""
    contractions = load_lexicon(spark, sf_dir, "contractions").contractions
    expanded_expr = text_rules.expand_contractions(
        text_rules.normalize_apostrophes("review_body"), contractions
    )
    return _select_expressions(
        _read_text_columns(spark, sf_dir, "review_body"), expanded_text=expanded_expr
    )


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize ASCII-folded review bodies into words, clitics, numbers, URLs and punctuation."""
    return _tokenize_bodies(spark, sf_dir)


def drop_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove numbers from the body tokens and count how many were dropped."""
    return _count_dropped_tokens(
        _tokenize_bodies(spark, sf_dir), token_rules.drop_numbers("tokens")
    )


def drop_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove URLs from the body tokens and return them in a separate column."""
    tokens_df = _tokenize_bodies(spark, sf_dir)
    return _select_expressions(
        tokens_df,
        tokens=token_rules.drop_urls("tokens"),
        urls=token_rules.filter_urls("tokens"),
    )


def drop_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove stop words from the body tokens and count how many were dropped."""
    lexicon = load_lexicon(spark, sf_dir, "ascii_folds", "stop_words")
    filtered_tokens_expr = token_rules.drop_stop_words("tokens", lexicon.stop_words)
    return _count_dropped_tokens(
        _tokenize_bodies(spark, sf_dir, lexicon), filtered_tokens_expr
    )


def letters_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip non-letter characters from each body token."""
    return _select_expressions(
        _tokenize_bodies(spark, sf_dir), tokens=token_rules.strip_non_letters("tokens")
    )


def drop_short_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove body tokens shorter than two characters."""
    return _select_expressions(
        _tokenize_bodies(spark, sf_dir), tokens=token_rules.drop_short_tokens("tokens")
    )


def lemmatize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lemmatize the body tokens and strip non-letter characters from the lemmas."""
    lexicon = load_lexicon(spark, sf_dir, "ascii_folds", "lemmas")
    return cleaning.lemmatize(
        _tokenize_bodies(spark, sf_dir, lexicon), "tokens", lexicon.lemmas
    )


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all cleaning rules to review bodies."""
    bodies_df = _read_text_columns(spark, sf_dir, "review_body")
    return (
        inputs.load_cleaner(spark, sf_dir)
        .clean_text(bodies_df, "review_body", "cleaned_text")
        .drop("review_body")
    )


def split_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split cleaned review bodies into token lists; a body with no words yields ``['']``."""
    return _select_expressions(
        clean_text(spark, sf_dir), tokens=token_rules.split_tokens("cleaned_text")
    )


def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cleaned reviews table, combining each raw row's headline and body into one token list."""
    reviews_df = repartition_if_small(
        require_columns(read_table(spark, sf_dir, "raw_reviews"), REVIEWS_SCHEMA)
    )
    return inputs.load_cleaner(spark, sf_dir).clean_reviews(reviews_df)


def textclean_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean product titles and review headlines with the ``textclean`` SQL function."""
    inputs.load_cleaner(spark, sf_dir).register(spark)
    return spark.sql(
        """SELECT review_id, textclean(product_title) AS cleaned_title, textclean(review_headline) AS cleaned_headline
        FROM {reviews}""",
        reviews=_read_text_columns(spark, sf_dir, "product_title", "review_headline"),
    )


def clean_keeping_negation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean reviews for rating prediction, decoding escapes and preserving and counting ``negations``."""
    cleaner = inputs.load_cleaner(
        spark, sf_dir, CleaningSettings(decode_escapes=True, keep_negations=True)
    )
    cleaned_df = cleaner.clean_reviews(
        _read_text_columns(spark, sf_dir, "review_headline", "review_body")
    )
    negation_tokens = F.filter(
        TOKENS_COLUMN, lambda token: lower(token).isin(*cleaning.NEGATIONS)
    )
    return cleaned_df.withColumn("negations", array_size(negation_tokens))


def token_loss_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens each cleaning rule removes from the deduplicated reviews, for tuning the lexicons."""
    reviews_df = inputs.read_distinct_reviews(
        spark, sf_dir, having=["review_headline", "review_body"]
    )
    return inputs.load_cleaner(spark, sf_dir).token_outcomes(reviews_df)
