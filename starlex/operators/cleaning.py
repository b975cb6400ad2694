"""Text cleaning that converts raw review text into lemmatised content words."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    count,
    expr,
    inline,
    when,
)

from starlex.functions import text as text_rules
from starlex.functions import tokens as token_rules
from starlex.functions.columns import TOKENS_COLUMN
from starlex.functions.sql import bind_once, literal, map_lookup
from starlex.operators.dictionary import translate
from starlex.settings import CleaningSettings
from starlex.sources.lexicons import Lexicon

# Stop words that negate the text after them, and therefore matter when predicting a rating.
NEGATIONS = frozenset({"no", "not", "nor", "never", "neither", "cannot"})

DOCUMENT_EXPR = text_rules.join_headline_body("review_headline", "review_body")


def lemmatize(
    df: DataFrame, tokens_col: str, lemmas: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Replace each token in ``tokens_col`` with its lemma, strip non-letters and drop results that are too short."""
    with_lemmas = translate(df, tokens_col, lemmas, "_lemmas")
    return with_lemmas.withColumn(
        tokens_col, expr(token_rules.normalize_tokens(f"`{tokens_col}`", "_lemmas"))
    ).drop("_lemmas")


@dataclass(frozen=True)
class TextCleaner:
    """Applies the cleaning rules, in this order:

    1. remove markup and decode entities;
    2. decode backslash escapes, if enabled in the settings;
    3. transliterate to ASCII;
    4. expand contractions;
    5. tokenize;
    6. drop numbers, URLs and stop words;
    7. lemmatise the remaining tokens, keeping lemmas of at least two letters.

    Unless the lemma table is too large to inline, this is a projection: it runs in the JVM, needs no shuffle
    and supports streaming DataFrames.
    """

    lexicon: Lexicon
    settings: CleaningSettings = CleaningSettings()

    @property
    def stop_words(self) -> frozenset[str]:
        """The effective stop words, excluding negations if ``keep_negations`` is set."""
        return (
            self.lexicon.stop_words - NEGATIONS
            if self.settings.keep_negations
            else self.lexicon.stop_words
        )

    def clean_tokens(self, df: DataFrame, text_expr: str, output_col: str) -> DataFrame:
        """Add an array column with the cleaned tokens of ``text_expr``, a column name or SQL expression."""
        return lemmatize(
            df.withColumn(output_col, expr(self._content_tokens(text_expr))),
            output_col,
            self.lexicon.lemmas,
        )

    def clean_text(self, df: DataFrame, text_expr: str, output_col: str) -> DataFrame:
        """Like ``clean_tokens``, with the tokens joined by spaces."""
        return self.clean_tokens(df, text_expr, output_col).withColumn(
            output_col, expr(token_rules.join_tokens(f"`{output_col}`"))
        )

    def clean_reviews(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review_headline`` and ``review_body`` with the token array ``review_body_clean``.

        The array is null if either text is null, and ``['']`` if all tokens are filtered out. No rows are dropped.
        """
        cleaned = self.clean_tokens(reviews, DOCUMENT_EXPR, "review_body").drop(
            "review_headline"
        )
        tokens = expr(token_rules.fill_empty_tokens("review_body"))
        return cleaned.withColumn("review_body", tokens).withColumnRenamed(
            "review_body", TOKENS_COLUMN
        )

    def register(self, spark: SparkSession, name: str = "textclean") -> None:
        """Register ``clean_text`` as a temporary SQL function. Spark inlines it, so it adds no overhead."""
        if isinstance(self.lexicon.lemmas, DataFrame):
            raise ValueError(
                "a SQL function cannot join a lemma table; raise spark.starlex.inlineBytes to inline it"
            )
        lemmas_expr = (
            f"transform(tokens, token -> {map_lookup('token', self.lexicon.lemmas)})"
        )
        normalized_expr = bind_once(
            "tokens",
            self._content_tokens("raw_text"),
            token_rules.normalize_tokens("tokens", lemmas_expr),
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(raw_text STRING) RETURNS STRING "
            f"RETURN {token_rules.join_tokens(normalized_expr)}"
        )

    def token_outcomes(self, reviews: DataFrame) -> DataFrame:
        """Count token occurrences, distinct tokens and reviews per outcome (kept, or dropped by a given rule)."""
        outcome_expr = f"""CASE
            WHEN {token_rules.is_number("token")} THEN 'number'
            WHEN {token_rules.is_url("token")} THEN 'url'
            WHEN {token_rules.is_in_word_list("token", self.stop_words)} THEN 'stop_word'
            WHEN lemma = {literal(token_rules.PRONOUN_LEMMA)} THEN 'pronoun'
            WHEN {token_rules.normalize_token("token", "lemma")} = '' THEN 'too_short'
            ELSE 'kept'
        END"""
        tokenized = reviews.select(
            expr(token_rules.tokenize(self._plain_text(DOCUMENT_EXPR))).alias("tokens")
        )
        labelled = translate(tokenized, "tokens", self.lexicon.lemmas, "lemmas").select(
            "tokens",
            expr(f"zip_with(tokens, lemmas, (token, lemma) -> {outcome_expr})").alias(
                "outcomes"
            ),
        )
        # Append each review's distinct outcomes. They get null tokens when zipped, and those rows give the review counts.
        outcomes = concat("outcomes", array_distinct("outcomes"))
        exploded = labelled.select(
            inline(arrays_zip(outcomes, "tokens")).alias("outcome", "token")
        )
        is_token = col("token").isNotNull()
        return (
            exploded.groupBy("outcome", "token")
            .count()
            .groupBy("outcome")
            .agg(
                F.sum(when(is_token, col("count"))).alias("tokens"),
                count("token").alias("distinct_tokens"),
                F.sum(when(~is_token, col("count"))).alias("reviews"),
            )
        )

    def _plain_text(self, text_expr: str) -> str:
        text_expr = text_rules.html_to_text(text_expr, self.lexicon.html_entities)
        if self.settings.decode_escapes:
            text_expr = text_rules.decode_escapes(text_expr)
        text_expr = text_rules.ascii_fold(text_expr, self.lexicon.ascii_folds)
        return text_rules.expand_contractions(text_expr, self.lexicon.contractions)

    def _content_tokens(self, text_expr: str) -> str:
        # A punctuation mark is only kept if it has its own lemma entry, so it rarely needs to be tokenized.
        lemmas = self.lexicon.lemmas
        include_punctuation = isinstance(lemmas, DataFrame) or any(
            len(form) == 1 and not form.isalnum() for form in lemmas
        )
        return token_rules.filter_content_tokens(
            token_rules.tokenize(self._plain_text(text_expr), include_punctuation),
            self.stop_words,
        )
