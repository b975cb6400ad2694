"""Look up each token of an array column in a dictionary of any size."""

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from starlex.functions.sql import map_lookup
from starlex.operators.rows import salted_join
from starlex.runtime import BROADCAST_BYTES, INLINE_BYTES, materialize

# For large dictionaries, only entries up to this size are inlined, so limiting their count also bounds their total size.
_SHORT_ENTRY_BYTES = 40
# Per-entry memory overhead of a broadcast dictionary on a worker.
_ENTRY_OVERHEAD_BYTES = 64


def translate(
    df: DataFrame,
    tokens_col: str,
    dictionary: DataFrame | Mapping[str, str],
    output_col: str,
    key_col: str | None = None,
) -> DataFrame:
    """Add an array column with the dictionary value for each token, or null for tokens with no entry.

    ``dictionary`` is a mapping, or a two-column table of unique string keys and string or integer values. A table
    within ``INLINE_BYTES`` is inlined as a literal in the plan, and one within ``BROADCAST_BYTES`` is broadcast, so
    neither shuffles ``df``. For a larger table, only the most frequent tokens are inlined and the long tail is resolved
    with a join. In that case, pass a unique ``key_col`` to avoid materializing ``df`` to generate row IDs.
    """
    if not isinstance(dictionary, DataFrame):
        return df.withColumn(
            output_col, _build_lookup_expr(tokens_col, dictionary, "string")
        )
    lookup_df = dictionary.toDF("_token", "_value")
    num_entries, size_bytes = lookup_df.agg(
        count("*"), coalesce(F.sum(_entry_size_bytes()), lit(0))
    ).first()
    if size_bytes <= INLINE_BYTES.of(df.sparkSession):
        return df.withColumn(output_col, _build_inline_lookup(tokens_col, lookup_df))
    if size_bytes + num_entries * _ENTRY_OVERHEAD_BYTES <= BROADCAST_BYTES.of(
        df.sparkSession
    ):
        return df.withColumn(output_col, _broadcast(tokens_col, lookup_df))
    if key_col:
        return _translate_by_join(
            df.withColumn("_row", col(key_col)), tokens_col, lookup_df, output_col
        )
    # Materialize so that the generated row IDs stay stable across task retries.
    keyed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    return _translate_by_join(keyed_df, tokens_col, lookup_df, output_col)


def _entry_size_bytes() -> Column:
    return octet_length(concat_ws("", "_token", col("_value").cast("string")))


def _build_lookup_expr(tokens_col: str, entries: Mapping, value_type: str) -> Column:
    return expr(
        f"transform(`{tokens_col}`, token -> {map_lookup('token', entries, value_type)})"
    )


def _build_inline_lookup(tokens_col: str, lookup_df: DataFrame) -> Column:
    return _build_lookup_expr(
        tokens_col,
        dict(zip(*lookup_df.toArrow().to_pydict().values())),
        dict(lookup_df.dtypes)["_value"],
    )


def _broadcast(tokens_col: str, lookup_df: DataFrame) -> Column:
    broadcast_table = lookup_df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())

    @arrow_udf(ArrayType(lookup_df.schema["_value"].dataType))
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys = pd.Index(broadcast_table.value["_token"].to_numpy(), object)
        values = broadcast_table.value["_value"].combine_chunks()
        for token_lists in batches:
            indices = keys.get_indexer(
                token_lists.values.to_numpy(zero_copy_only=False)
            )
            matched_values = values.take(pa.array(indices, mask=indices < 0))
            yield pa.ListArray.from_arrays(
                token_lists.offsets, matched_values, mask=token_lists.is_null()
            )

    return look_up(tokens_col)


def _translate_by_join(
    keyed_df: DataFrame, tokens_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    # Wrap each inlined value in an array to distinguish "no dictionary entry" ([null]) from "not inlined" (null).
    frequent_entries = (
        keyed_df.select(explode(array_compact(tokens_col)).alias("_token"))
        .groupBy("_token")
        .count()
        .join(lookup_df, "_token", "left")
        .where(_entry_size_bytes() <= _SHORT_ENTRY_BYTES)
        .orderBy(desc("count"), "_token")
        .limit(INLINE_BYTES.of(keyed_df.sparkSession) // _SHORT_ENTRY_BYTES)
        .select("_token", array("_value").alias("_value"))
    )
    inlined_values = _build_inline_lookup(tokens_col, frequent_entries)

    exploded = keyed_df.select(
        "_row",
        posexplode(
            arrays_zip(col(tokens_col).alias("token"), inlined_values.alias("answer"))
        ),
    )
    tail_tokens = exploded.where(col("col.answer").isNull()).select(
        "_row", "pos", col("col.token").alias("_token")
    )
    tail_values = (
        salted_join(tail_tokens, lookup_df, "_token", spread_by="_row", how="left")
        .groupBy("_row")
        .agg(collect_list(struct("pos", "_value")).alias("_joined"))
    )

    def to_indexed_value(wrapped_value: Column, pos: Column) -> Column:
        return when(
            wrapped_value.isNotNull(),
            struct(pos.alias("pos"), wrapped_value[0].alias("_value")),
        )

    indexed_values = concat(
        array_compact(transform(inlined_values, to_indexed_value)),
        coalesce("_joined", array()),
    )
    return (
        keyed_df.join(tail_values, "_row", "left")
        .withColumn(output_col, sort_array(indexed_values)["_value"])
        .drop("_row", "_joined")
    )
