"""Tests for token files: round trips checked against the tokenizers library, random access and corruption."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from starlex.llm import queries
from starlex.llm.seekable import DamagedFile, FrameReader, FrameWriter
from starlex.llm.token_files import read_token_files, write_token_files
from starlex.llm.tokenizer import load_encoder
from tests.llm.samples import EDGE_CASE_TEXTS_BY_ID, create_documents_df, generate_text
from tests.support import read_rows

FRAMES = [b"first frame", b"", bytes(range(256)) * 40, b"last"]


def expected_documents(tokenizer_path, texts, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    token_ids = [
        [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, end_id]
        for doc_id in sorted(texts)
    ]
    return list(
        zip(
            sorted(texts),
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


def seekable_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream, 1)
    for frame in FRAMES:
        writer.write(frame)
    writer.finish()
    return bytearray(stream.getvalue())


def test_frames_support_random_access_and_standard_zstd_decompression():
    data = seekable_file()
    assert list(FrameReader(pa.BufferReader(data), "file").read(1, 2)) == FRAMES[1:3]
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(FRAMES)


def test_corrupt_byte_fails_only_the_affected_frame():
    data = seekable_file()
    data[data.index(b"first")] ^= 1
    reader = FrameReader(pa.BufferReader(data), "file")
    assert list(reader.read(1, 3)) == FRAMES[1:]
    with pytest.raises(DamagedFile, match="checksum"):
        list(reader.read(0, 0))


@pytest.mark.parametrize("kept", [slice(0, 3), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(kept):
    with pytest.raises(DamagedFile, match="seek table"):
        FrameReader(pa.BufferReader(seekable_file()[kept]), "file")


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(
    spark, odd_docs, tokenizer_folder, tmp_path, name, by_word
):
    folder = str(tmp_path / "with space")
    write_token_files(
        odd_docs,
        folder,
        load_encoder(spark, tokenizer_folder / name, by_word),
        end_id=2,
    )
    expected = expected_documents(tokenizer_folder / name, EDGE_CASE_TEXTS_BY_ID, 2)
    assert sorted(read_token_files(spark, folder).collect()) == expected


def test_token_ids_wider_than_16_bits_round_trip(spark, tokenizer_folder, tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.WORD_TOKENIZER_FILE))
    tokenizer.add_tokens([f"<extra{index}>" for index in range(17_000)])
    tokenizer.save(tokenizer_path := str(tmp_path / "wide.json"))
    texts = {1: "a <extra16999> b"}
    write_token_files(
        create_documents_df(spark, texts.items()),
        str(tmp_path / "out"),
        load_encoder(spark, tokenizer_path),
        end_id=70_000,
    )
    assert read_token_files(
        spark, str(tmp_path / "out")
    ).collect() == expected_documents(tokenizer_path, texts, 70_000)


def test_only_requested_documents_are_decompressed(spark, tokenizer_folder, tmp_path):
    tokenizer_path = tokenizer_folder / queries.WORD_TOKENIZER_FILE
    texts = {2 * index: generate_text(index, 30) for index in range(100)}
    write_token_files(
        create_documents_df(spark, texts.items()),
        str(tmp_path),
        load_encoder(spark, tokenizer_path),
        end_id=2,
    )
    first_file = min(tmp_path.glob("*.zst"))
    # Deliberately corrupt the first document's frame.
    first_file.write_bytes(b"\0" * 20 + first_file.read_bytes()[20:])

    requested_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (2, 4, 4, 5, 100, 198, 999, -1, None)], "doc_id int"
    )
    expected = [
        row
        for row in expected_documents(tokenizer_path, texts, 2)
        if row[0] in (2, 4, 100, 198)
    ]
    assert (
        sorted(read_token_files(spark, str(tmp_path), requested_ids_df).collect())
        == expected
    )
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips_and_overwrite_is_rejected(
    spark, no_docs, tokenizer_folder, tmp_path
):
    encoder = load_encoder(spark, tokenizer_folder / queries.WORD_TOKENIZER_FILE)
    write_token_files(no_docs, str(tmp_path), encoder, end_id=2)
    assert (
        read_token_files(spark, str(tmp_path), spark.range(3).toDF("doc_id")).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), encoder, end_id=2)


def test_query_matches_tokenizers_library(spark, small_folder, tokenizer_folder):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_folder, "documents")}
    tokenized_docs = expected_documents(
        tokenizer_folder / queries.WORD_TOKENIZER_FILE, texts, queries.EOS_TOKEN_ID
    )
    expected = [
        (*index_fields, zlib.crc32(np.array(token_ids, "<u4")))
        for *index_fields, token_ids in tokenized_docs
    ]
    assert (
        sorted(queries.token_file_round_trip(spark, small_folder).collect()) == expected
    )
