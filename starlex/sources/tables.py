"""Input table schemas and the readers that enforce them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlex.sources import files

# The columns of the wide review export that cleaning uses.
REVIEW_CONTENT_SCHEMA = "product_id string, product_title string, review_headline string, review_body string, star_rating int"
REVIEWS_SCHEMA = f"review_id bigint, {REVIEW_CONTENT_SCHEMA}"
CLEANED_CONTENT_SCHEMA = "product_id string, product_title string, review_body_clean array<string>, star_rating int"
CLEANED_REVIEWS_SCHEMA = f"review_id bigint, {CLEANED_CONTENT_SCHEMA}"
SPLIT_REVIEWS_SCHEMA = f"{CLEANED_REVIEWS_SCHEMA}, split string"
REVIEW_EDITS_SCHEMA = (
    f"edit_id bigint, edited_at timestamp, withdrawn boolean, {REVIEWS_SCHEMA}"
)
SCORE_LOG_SCHEMA = "score_id bigint, review_id bigint, model_name string, scored_at timestamp, star_rating int, prediction double"
WORD_VECTORS_SCHEMA = "word string, word_index bigint, vector array<float>"
RATING_MODELS_SCHEMA = (
    "model_name string, width int, input_kernel array<array<float>>, recurrent_kernel array<array<float>>, "
    "gate_bias array<float>, hidden_kernel array<array<float>>, hidden_bias array<float>, "
    "output_kernel array<float>, output_bias float"
)

SCHEMAS = {
    "raw_reviews": f"{REVIEWS_SCHEMA}, review_date date",
    "token_reviews": SPLIT_REVIEWS_SCHEMA,
    "review_edits": REVIEW_EDITS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "word_probes": "probe_id bigint, positive_words array<string>, negative_words array<string>",
    "word_vectors": WORD_VECTORS_SCHEMA,
    "rating_models": RATING_MODELS_SCHEMA,
    "html_entities": "entity string, glyph string",
    "ascii_folds": "glyph string, replacement string",
    "contractions": "contraction string, expansion string",
    "stop_words": "word string",
    "lemmas": "form string, lemma string",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema``, raising a ``SchemaError`` that lists any missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*expected_types)


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read externally produced Parquet and validate its columns against ``schema``."""
    return require_columns(spark.read.parquet(path), schema)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
