"""Skew-resistant row selection, row numbering and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from starlex.functions.sql import constant
from starlex.runtime import checkpoint

_NUM_SALTS = 4096
_ROWS_PER_SALT = 250
# ``salted_join_by_count`` only salts keys with at least 1/N of the rows, so it broadcasts at most N keys.
_MAX_SALTED_KEYS = 20_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Each task shuffles one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows for each key, with their 1-based rank in a ``place`` column.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top_n)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 0-based row number following the total order ``order_by``, without moving all rows to one partition.

    Each range partition numbers its own rows, then offsets them by the row count of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        partitioned.withColumns(
            {
                "_range": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min(output_column)).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    preceding_rows = 0
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = preceding_rows - min_id
        preceding_rows += row_count
    offset = expr(constant(offsets, "array<bigint>"))[col("_range")]
    return partitioned.withColumn(output_column, col(output_column) + offset).drop(
        "_range"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str, how: str
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with unique keys, using salting.

    Rows are salted by a hash of their ``spread_by`` column. Each lookup row is replicated only for the salts
    that occur with its key, so rare keys add no overhead.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    replicated = salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def salted_join_by_count(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join to a materialized lookup table with unique ``join_keys`` and a ``count`` of ``df`` rows per key.

    Rows of a hot key are salted by a hash of their ``spread_by`` columns, and its lookup row is replicated per salt.
    """
    required_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_NUM_SALTS))
    hot_threshold = lookup_df.agg(F.sum("count") / _MAX_SALTED_KEYS).scalar()
    hot_keys = broadcast(
        lookup_df.filter((required_salts > 1) & (col("count") >= hot_threshold)).select(
            *join_keys, required_salts.alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated = lookup_df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"])
        .drop("_salt")
    )
