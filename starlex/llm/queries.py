"""Predefined corpus queries. Each takes a SparkSession and a directory of tables named ``<table>.parquet``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    to_json,
)

from starlex.llm import bpe
from starlex.llm.embedding_dedup import group_similar_embeddings
from starlex.llm.jaccard import group_near_duplicates
from starlex.llm.main_text import extract_articles
from starlex.llm.packing import pack_separating_near_duplicates
from starlex.llm.quality import fit_quality_model
from starlex.llm.repeats import bytes_outside_spans, mark_repeats
from starlex.llm.token_files import read_token_files, write_token_files
from starlex.llm.tokenizer import load_encoder
from starlex.llm.warc import read_warc, write_warc
from starlex.runtime import new_temp_path, repartition_if_small
from starlex.sources.tables import table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name).absolute()


def _table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name)).select(*columns)


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as holdout. Those with a null id have no label and are excluded."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document pieces to sequences, with at most one piece per source and near-duplicate group in each."""
    return pack_separating_near_duplicates(
        _table(spark, sf_dir, "documents", "doc_id", "text", "source")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the held-out third."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text")
    model = fit_quality_model(
        docs,
        _table(spark, sf_dir, "labels", "doc_id", "quality").filter(~_is_held_out()),
    )
    return model.classify(repartition_if_small(docs)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read the records back."""
    output_dir = new_temp_path(spark, "warc")
    write_warc(_table(spark, sf_dir, "pages", "page_id", "url", "html"), output_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document duplicates 100 or more bytes of earlier text, and hash the remainder."""
    marked = mark_repeats(_table(spark, sf_dir, "documents", "doc_id", "text"))
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return marked.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    vocab = bpe.read_token_table(spark, _tokenizer_file(BYTE_RANKS_FILE))
    encoded = bpe.encode(_table(spark, sf_dir, "documents", "doc_id", "text"), vocab)
    ids_csv = btrim(to_json("ids"), lit("[]"))
    with_stats = encoded.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "ids_sha256": sha2(ids_csv, 256)}
    )
    return (
        bpe.decode(with_stats, vocab)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's token ids to seekable files, read them back, and return their location and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    encoder = load_encoder(spark, _tokenizer_file(WORD_TOKENIZER_FILE), by_word=True)
    write_token_files(
        _table(spark, sf_dir, "documents", "doc_id", "text"),
        output_dir,
        encoder,
        EOS_TOKEN_ID,
    )
    return (
        read_token_files(spark, output_dir, packed=True)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(
        repartition_if_small(_table(spark, sf_dir, "pages", "page_id", "url", "html"))
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return group_similar_embeddings(
        _table(spark, sf_dir, "embeddings", "vec_id", "embedding", "label")
    )


def trigram_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return group_near_duplicates(
        _table(spark, sf_dir, "documents", "doc_id", "text"), width=3, threshold=0.9
    )
