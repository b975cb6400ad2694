"""Join-based byte-level BPE: each distinct pre-token is encoded once, and its token ids are joined back to the corpus.

Pre-token frequencies are highly skewed, so the join is split in two. A bounded number of the most frequent pre-tokens
are broadcast. The rest are exploded with their positions, shuffle-joined, and reassembled by position.
"""

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    length,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from starlex.kernels.arrays import list_lengths
from starlex.kernels.memory import with_memory_cleanup
from starlex.llm import varints
from starlex.llm.batches import split_batches_by_size, lengths_to_offsets
from starlex.llm.merges import Merges
from starlex.llm.pretokens import character_classes, split_pretokens
from starlex.llm.rows import concat_bytes, deduplicate_by_id, text_or_empty
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import (
    BROADCAST_BYTES,
    ScratchSpace,
    materialize,
    repartition_if_small,
)

_WORD_COUNTS_SCHEMA = "word binary, count bigint"
_TEXT_BATCH_BYTES = 8 << 20
# Pre-tokenize texts and fill document templates in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
_MAX_COMMON_WORD_LENGTH = 32
_DECODE_BATCH_TOKENS = 1 << 17


def read_token_table(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a local rank file into ``token_id`` and ``token_bytes``. Each line holds a base64 token and its rank."""
    fields = Path(path).read_bytes().split()
    ids = pa.array(map(int, fields[1::2]), pa.int32())
    tokens = pa.array(map(b64decode, fields[::2]), pa.binary())
    return materialize(
        spark.createDataFrame(
            pa.table({"token_id": ids, "token_bytes": tokens})
        ).coalesce(1)
    )


def _require_broadcastable(tokens: DataFrame) -> None:
    size_bytes = tokens.agg(F.sum(length("token_bytes") + 8)).first()[0] or 0
    if size_bytes > BROADCAST_BYTES.of(tokens.sparkSession):
        raise ValueError(
            f"a token table of {size_bytes} bytes exceeds {BROADCAST_BYTES.setting}"
        )


def _pack_token_ids(token_id_lists: pa.Array) -> pa.Array:
    """Varint-encode each word's token ids. The lowest bit flags a word's last id, so results can be concatenated."""
    offsets = lengths_to_offsets(list_lengths(token_id_lists))
    flagged_ids = token_id_lists.flatten().to_numpy() << 1
    flagged_ids[offsets[1:] - 1] |= 1
    return varints.encode_varints(flagged_ids, offsets)


def _unpack_token_ids(column: pa.Array) -> pa.Array:
    """Decode a column of packed token ids into one list of ids per word."""
    flagged_ids, _ = varints.decode_varints(column)
    return pa.ListArray.from_arrays(
        np.append(0, np.flatnonzero(flagged_ids & 1) + 1), flagged_ids >> 1
    )


def _pretokenize_batches(
    classes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple[pa.Array, pa.Array, np.ndarray]]]:
    """Yield lists of (doc ids, words, per-text word offsets) chunks, large enough to amortize building a hash table."""
    chunks, buffered_bytes = [], 0
    for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
        chunks.append((batch["doc_id"], *split_pretokens(batch["text"], classes.value)))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _TEXT_BATCH_BYTES:
            yield chunks
            chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


@with_memory_cleanup
def _count_words(
    classes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in _pretokenize_batches(classes, batches):
        counts = pc.value_counts(pa.chunked_array([words for _, words, _ in chunks]))
        yield pa.record_batch(counts.flatten(), ["word", "count"])


@with_memory_cleanup
def _encode_words(
    merges: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "spelling", _pack_token_ids(merges.value.spell(batch["word"]))
        )


def _lookup_common_words(
    classes: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc ids, words, per-text word offsets, word codes) for each chunk.

    A word's code is its 1-based index in the common word table, or 0 if the word is rare.
    """
    for chunks in _pretokenize_batches(classes, batches):
        common_indexes = pc.index_in(
            pa.chunked_array([words for _, words, _ in chunks]), common.value["word"]
        )
        chunk_ends = np.cumsum([len(words) for _, words, _ in chunks])
        for chunk, indexes in zip(
            chunks, np.split(common_indexes.fill_null(-1).to_numpy(), chunk_ends)
        ):
            yield *chunk, indexes + 1


@with_memory_cleanup
def _explode_rare_words(
    classes: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, words, offsets, word_codes in _lookup_common_words(
        classes, common, batches
    ):
        rare_indexes = np.flatnonzero(word_codes == 0)
        doc_indexes = np.searchsorted(offsets, rare_indexes, "right") - 1
        positions = (rare_indexes - offsets[doc_indexes]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indexes),
                "position": positions,
                "word": words.take(rare_indexes),
            }
        )


@with_memory_cleanup
def _build_document_templates(
    classes: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, _, offsets, word_codes in _lookup_common_words(
        classes, common, batches
    ):
        yield pa.record_batch(
            {"doc_id": doc_ids, "outline": varints.encode_varints(word_codes, offsets)}
        )


@with_memory_cleanup
def _fill_document_templates(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each document template (the ``outline`` column) into token ids.

    Common words are looked up by code, and each 0 placeholder is filled with the document's next rare word.
    """
    common_ids = _unpack_token_ids(common.value["spelling"].combine_chunks())
    for batch in batches:
        token_id_lists = pa.concat_arrays(
            [common_ids, _unpack_token_ids(batch["rare"].fill_null(b""))]
        )
        next_rare_index = len(common_ids)
        for chunk in split_batches_by_size([batch], "outline", _CHUNK_BYTES):
            word_codes, offsets = varints.decode_varints(chunk["outline"])
            placeholders = np.flatnonzero(word_codes == 0)
            word_codes[placeholders] = (
                next_rare_index + 1 + np.arange(len(placeholders))
            )
            next_rare_index += len(placeholders)
            encoded_words = token_id_lists.take(word_codes - 1)
            ids = pa.ListArray.from_arrays(
                encoded_words.offsets.take(offsets), encoded_words.values
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def _most_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words with their packed token ids.

    The frequency cutoff comes from a histogram of counts, so no task has to rank the words.
    """
    eligible = words.where(
        (col("count") > 1) & (length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    histogram = (
        eligible.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    included_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"]) <= limit
    ]
    selected = (
        eligible.where(col("count") >= int(included_counts[-1]))
        if len(included_counts)
        else eligible.limit(0)
    )
    # The most frequent words get the lowest codes, which take the fewest varint bytes in a document template.
    return (
        selected.toArrow()
        .sort_by([("count", "descending")])
        .drop_columns("count")
        .combine_chunks()
    )


def encode(
    docs: DataFrame, tokens: DataFrame, common_words: int = 500_000
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) using the ranks in a token table, returning doc_id and token ``ids``.

    Special tokens are not supported: their strings are encoded as ordinary text. Null or empty text yields no token
    ids. Missing and duplicate doc ids are handled by ``deduplicate_by_id``. At most ``common_words`` pre-tokens of up
    to 32 bytes are broadcast; this limit does not affect the result.
    """
    spark = docs.sparkSession
    _require_broadcastable(tokens)
    token_table = tokens.toArrow()
    ranks = dict(
        zip(token_table["token_bytes"].to_pylist(), token_table["token_id"].to_pylist())
    )
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level token table needs a token for every single byte")
    merges, classes = map(
        spark.sparkContext.broadcast, (Merges.of(ranks), character_classes())
    )
    texts = repartition_if_small(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    ).withColumn("text", text_or_empty())

    with ScratchSpace(spark) as scratch:
        counts = texts.mapInArrow(partial(_count_words, classes), _WORD_COUNTS_SCHEMA)
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
        words = scratch.store(
            counts.mapInArrow(
                partial(_encode_words, merges),
                f"{_WORD_COUNTS_SCHEMA}, spelling binary",
            )
        )
        common = spark.sparkContext.broadcast(_most_frequent_words(words, common_words))

        rare_words = texts.mapInArrow(
            partial(_explode_rare_words, classes, common),
            "doc_id bigint, position int, word binary",
        )
        rare_words = scratch.store(
            salted_join_by_count(rare_words, words, ["word"], ["doc_id"]).select(
                "doc_id", "position", "spelling"
            )
        )
        scratch.release(words)
        ordered_ids = sort_array(collect_list(struct("position", "spelling")))[
            "spelling"
        ]
        rare_words = materialize(
            rare_words.groupBy("doc_id").agg(concat_bytes(ordered_ids).alias("rare"))
        )

    templates = texts.mapInArrow(
        partial(_build_document_templates, classes, common),
        "doc_id bigint, outline binary",
    )
    joined = templates.join(rare_words, "doc_id", "left")
    return joined.mapInArrow(
        partial(_fill_document_templates, common), "doc_id bigint, ids array<int>"
    )


@with_memory_cleanup
def _decode_batches(
    tokens: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_ids = pd.Index(tokens.value["token_id"].to_numpy())
    token_bytes = tokens.value["token_bytes"].combine_chunks()
    for batch in batches:
        lengths = list_lengths(batch["ids"])
        _, starts, sizes = np.unique(
            np.cumsum(lengths) // _DECODE_BATCH_TOKENS,
            return_index=True,
            return_counts=True,
        )
        for chunk in map(batch.slice, starts, sizes):
            ids = chunk["ids"].flatten()
            token_rows = token_ids.get_indexer(ids.to_numpy(zero_copy_only=False))
            matched_bytes = token_bytes.take(pa.array(token_rows, mask=token_rows < 0))
            byte_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(list_lengths(chunk["ids"])), matched_bytes
            )
            yield chunk.drop_columns("ids").append_column(
                "decoded",
                pc.binary_join(byte_lists, pa.scalar(b"", matched_bytes.type)),
            )


def decode(encoded: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace the token ``ids`` column with a binary ``decoded`` column, overwriting any existing column of that name.

    Each task looks up whole batches of ids in the broadcast token table, which avoids an explode and a shuffle. A null
    or empty list decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    _require_broadcastable(tokens)
    token_table = (
        tokens.where(col("token_id").isNotNull())
        .select("token_id", "token_bytes")
        .toArrow()
    )
    df = encoded.drop("decoded")
    schema = StructType([field for field in df.schema if field.name != "ids"]).add(
        "decoded", "binary"
    )
    return df.mapInArrow(
        partial(
            _decode_batches, tokens.sparkSession.sparkContext.broadcast(token_table)
        ),
        schema,
    )
