"""Read and write cleaned reviews, partitioned by split."""

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlex.functions.columns import SPLITS, in_split
from starlex.sources import files
from starlex.sources.tables import (
    CLEANED_REVIEWS_SCHEMA,
    SPLIT_REVIEWS_SCHEMA,
    require_columns,
)


class SplitPaths(NamedTuple):
    """Separate paths for the three splits. The data does not need a ``split`` column."""

    train: str
    validation: str
    test: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Union the ``schema`` columns of all three paths, adding a ``split`` column with each row's source."""
        split_dfs = (require_columns(_read(spark, path), schema) for path in self)
        return reduce(
            DataFrame.union,
            (df.withColumn("split", lit(name)) for name, df in zip(SPLITS, split_dfs)),
        )


# Either a single path with ``split`` as a partition or data column, or a separate path for each split.
SplitSource = str | SplitPaths


def write_splits(reviews_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the reviews as Parquet partitioned by split, in a single pass."""
    files.replace(require_columns(reviews_df, SPLIT_REVIEWS_SCHEMA), path, "split")


def read_splits(spark: SparkSession, source: SplitSource) -> DataFrame:
    """Read the reviews from all splits."""
    if isinstance(source, SplitPaths):
        return source.read(spark, CLEANED_REVIEWS_SCHEMA)
    return require_columns(_read(spark, source), SPLIT_REVIEWS_SCHEMA)


def read_split(spark: SparkSession, source: SplitSource, split_name: str) -> DataFrame:
    """Read one split without scanning the others. Data with no ``split`` column is treated as the requested split."""
    reviews_df = _read(
        spark, getattr(source, split_name) if isinstance(source, SplitPaths) else source
    )
    if isinstance(source, SplitPaths) or "split" not in reviews_df.columns:
        reviews_df = reviews_df.withColumn("split", lit(split_name))
    return require_columns(reviews_df, SPLIT_REVIEWS_SCHEMA).filter(
        in_split(split_name)
    )


def get_split_paths(source: SplitSource) -> tuple[str, ...]:
    """Return all paths that the splits are read from."""
    return tuple(source) if isinstance(source, SplitPaths) else (source,)


def _read(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # Writing an empty DataFrame leaves a directory with no data files, so there is no schema to infer.
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return files.create_small_dataframe(spark, [], SPLIT_REVIEWS_SCHEMA)
