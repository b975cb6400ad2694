"""Encode batches of text inside Spark tasks using the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starlex.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    split_words,
    to_bytes,
    to_list,
)

_WORDS_PER_CALL = 512
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


class TextEncoder(NamedTuple):
    """A function that encodes a batch of texts as binary token ids, and the numpy dtype of those ids."""

    encode: Callable[[pa.Array], pa.Array]
    id_type: np.dtype


def _encode_words(
    tokenizer: Tokenizer, words: list[str], id_type: np.dtype
) -> list[bytes]:
    encoded_words = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            * id_type.itemsize
        )
        encoded_words += to_list(from_bytes(np.array(encoding.ids, id_type), offsets))
    return encoded_words


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, bytes], texts: pa.Array, id_type: np.dtype
) -> pa.Array:
    words, indexes, offsets = split_words(texts)
    words = words.to_numpy(zero_copy_only=False)
    encoded_words = np.fromiter(map(cache.get, words), object, len(words))
    cache_misses = np.flatnonzero(np.equal(encoded_words, None))
    new_words = words[cache_misses].tolist()
    new_encoded_words = _encode_words(tokenizer, new_words, id_type)
    encoded_words[cache_misses] = np.fromiter(
        new_encoded_words, object, len(cache_misses)
    )
    cacheable = (
        entry
        for entry in zip(new_words, new_encoded_words)
        if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
    )
    cache.update(islice(cacheable, _MAX_CACHED_WORDS - len(cache)))
    data, word_offsets = to_bytes(pa.array(encoded_words, pa.binary()).take(indexes))
    return from_bytes(data, word_offsets[offsets])


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array, id_type: np.dtype) -> pa.Array:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in to_list(texts)
    ]
    lengths = np.fromiter(map(len, ids), np.int64)
    return from_bytes(
        np.fromiter(chain.from_iterable(ids), id_type),
        lengths_to_offsets(lengths) * id_type.itemsize,
    )


def load_encoder(
    spark: SparkSession, path: str | os.PathLike, by_word: bool = False
) -> TextEncoder:
    """Load a ``tokenizer.json`` on the driver, broadcast it and return an encoder that adds no special tokens.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges across it. A text is then encoded by
    concatenating the token ids of its words, and each worker caches up to a million words to avoid re-encoding them.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_type = np.dtype(
        "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    # Workers reuse a broadcast value across tasks, so the parsed tokenizer and word cache stored in it persist too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer.to_str(), "cache": {}}
    )

    def encode(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        if by_word:
            return _encode_by_word(state["tokenizer"], state["cache"], texts, id_type)
        return _encode_whole(state["tokenizer"], texts, id_type)

    return TextEncoder(encode, id_type)
