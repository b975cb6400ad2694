"""Tests for writing splits, models and keyed tables, and for validating them on read."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starlex.operators.rating import SequenceEncoder
from starlex.operators.word_model import ModelError, WordModel
from starlex.plans import clean
from starlex.queries import inputs, reviews_sql
from starlex.runtime import BROADCAST_BYTES
from starlex.sources import models
from starlex.sources.keyed_table import KeyedTable
from starlex.sources.splits import read_split, read_splits, write_splits
from starlex.sources.tables import (
    WORD_VECTORS_SCHEMA,
    SchemaError,
    read_table,
    table_path,
)
from tests.support import assert_same_table, get_physical_plan, rows_of, run_sql


def test_single_split_is_read_with_partition_pruning(spark, odd_folder, tmp_path):
    reviews_df = read_table(spark, odd_folder, "token_reviews")
    write_splits(reviews_df, str(tmp_path))
    expected = rows_of(reviews_df.filter("split = 'test'").drop("split"), "review_id")
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/split=test"), "review_id") == expected
    )
    assert "PartitionFilters: [isnotnull(split" in get_physical_plan(
        read_split(spark, str(tmp_path), "test")
    )


def test_overwrite_removes_stale_split_partitions(
    spark, odd_folder, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    reviews_df = read_table(spark, odd_folder, "token_reviews")
    write_splits(reviews_df, str(tmp_path))
    write_splits(reviews_df.filter("split = 'test'"), str(tmp_path))
    assert {row["split"] for row in read_splits(spark, str(tmp_path)).collect()} == {
        "test"
    }
    write_splits(reviews_df.limit(0), str(tmp_path))
    assert read_splits(spark, str(tmp_path)).count() == 0


def test_invalid_export_reports_all_schema_errors(spark, odd_folder, tmp_path):
    export_df = read_table(spark, odd_folder, "raw_reviews").drop("review_body")
    export_df.withColumn(
        "star_rating", col("star_rating").cast("string")
    ).write.parquet(f"{tmp_path}/export")
    with pytest.raises(
        SchemaError,
        match="review_body must be string but is missing; star_rating must be int",
    ):
        clean.clean_and_split(
            spark, f"{tmp_path}/export", odd_folder, f"{tmp_path}/splits"
        )
    assert not (tmp_path / "splits").exists()


def test_read_split_rejects_raw_reviews(spark, odd_folder):
    with pytest.raises(SchemaError, match="review_body_clean"):
        read_split(spark, table_path(odd_folder, "raw_reviews"), "train")


def test_validation_writes_each_review_to_exactly_one_partition(
    spark, odd_folder, tmp_path
):
    validated_df = clean.validate_reviews(
        spark, table_path(odd_folder, "raw_reviews"), str(tmp_path)
    )
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/verdict={name}")
        for name in ("accepted", "quarantine")
    )
    assert {row["problem"] for row in accepted_df.collect()} == {None}
    problems = {row["problem"] for row in quarantine_df.collect()}
    assert problems == {
        "no_rating",
        "bad_rating",
        "no_headline",
        "no_body",
        "blank_text",
    }
    assert (
        accepted_df.count() + quarantine_df.count()
        == validated_df.select("review_id").distinct().count()
    )
    accepted_rows = rows_of(
        clean.read_accepted_reviews(spark, str(tmp_path)), "review_id"
    )
    assert accepted_rows == rows_of(accepted_df.drop("copies", "problem"), "review_id")


def test_incremental_edit_merge_is_idempotent_and_order_independent(
    spark, odd_folder, tmp_path
):
    export_path = table_path(odd_folder, "raw_reviews")
    all_edits_path = table_path(odd_folder, "review_edits")
    edits_df = read_table(spark, odd_folder, "review_edits")
    edits_df.withColumn("lot", col("edit_id") % 2).write.partitionBy("lot").parquet(
        f"{tmp_path}/edits"
    )
    for edits_path in (
        f"{tmp_path}/edits/lot=1",
        all_edits_path,
        f"{tmp_path}/edits/lot=0",
    ):
        merged_df = clean.merge_review_edits(
            spark, export_path, edits_path, odd_folder, f"{tmp_path}/table"
        )
    assert_same_table(
        merged_df.toArrow(), run_sql(reviews_sql.MERGE_REVIEW_EDITS_SQL, odd_folder)
    )


@pytest.mark.parametrize("limit", [0, BROADCAST_BYTES.default])
def test_keyed_table_writes_only_changes_and_ignores_uncommitted_merge(
    spark, tmp_path, configure, limit
):
    configure(BROADCAST_BYTES.setting, limit)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], ["version"]
    )

    def create_updates_df(start, end, version):
        return spark.range(start, end, numPartitions=1).withColumn(
            "version", lit(version)
        )

    assert table.read().count() == 0
    table.merge(create_updates_df(0, 20_000, 5))
    table.merge(create_updates_df(19_999, 20_001, 4))
    table.merge(create_updates_df(0, 1, 9))
    (tmp_path / "changes=0" / "batch=1" / "_SUCCESS").unlink()
    table.merge(create_updates_df(1, 2, 6))
    expected = dict.fromkeys(range(20_000), 5) | {20_000: 4, 1: 6}
    assert dict(table.read().collect()) == expected and table.read().count() == len(
        expected
    )
    assert [path.name for path in tmp_path.glob("snapshot=*")] == ["snapshot=0"]

    table.merge(create_updates_df(5_000, 20_000, 7))
    expected |= dict.fromkeys(range(5_000, 20_000), 7)
    assert dict(spark.read.parquet(f"{tmp_path}/snapshot=1").collect()) == expected


@pytest.mark.parametrize(
    ("indexes", "sizes", "problem"),
    [
        ([0, 1, 3], [2, 2, 2], "gaps"),
        ([0, 0, 2], [2, 2, 2], "repeats"),
        ([1, 2, 3], [2, 2, 2], "from 0"),
        ([0, 1, 2], [2, 3, 2], "one size"),
    ],
)
def test_load_rejects_invalid_word_model(spark, tmp_path, indexes, sizes, problem):
    rows = [
        (word, index, [1.0] * size) for word, index, size in zip("abc", indexes, sizes)
    ]
    spark.createDataFrame(rows, WORD_VECTORS_SCHEMA).write.parquet(f"{tmp_path}/model")
    with pytest.raises(ModelError, match=problem):
        models.load_word_model(spark, f"{tmp_path}/model")


def test_load_rejects_word_model_missing_last_part_file(spark, odd_folder, tmp_path):
    vectors_df = read_table(spark, odd_folder, "word_vectors").repartitionByRange(
        2, "word_index"
    )
    models.save_word_model(WordModel.of(vectors_df), str(tmp_path))
    max(tmp_path.glob("part-*.parquet")).unlink()
    with pytest.raises(ModelError, match="words that were saved"):
        models.load_word_model(spark, str(tmp_path))


def test_saved_rating_model_overwrites_previous_and_preserves_predictions(
    spark, odd_folder, tmp_path
):
    word_model = inputs.word_model(spark, odd_folder)
    reviews_df = read_table(spark, odd_folder, "token_reviews")
    models_by_name = models.import_rating_models(
        read_table(spark, odd_folder, "rating_models"), word_model
    )
    plain_model = replace(
        models_by_name["plain"],
        encoder=SequenceEncoder(word_model, 3, skip_padding=True),
    )
    models.save_rating_model(models_by_name["layered"], str(tmp_path))
    models.save_rating_model(plain_model, str(tmp_path))
    loaded_model = models.ModelLocation(str(tmp_path)).load(spark)
    assert rows_of(loaded_model.predict(reviews_df), "review_id") == rows_of(
        plain_model.predict(reviews_df), "review_id"
    )


@pytest.mark.parametrize(
    "lost",
    ["_SUCCESS", "part=words/part-*", "part=weights/part-*", "part=encoder/part-*"],
)
def test_load_rejects_incomplete_rating_model(spark, odd_folder, tmp_path, lost):
    models.save_rating_model(
        inputs.get_plain_model_location(odd_folder).load(spark), str(tmp_path)
    )
    max(tmp_path.glob(lost)).unlink()
    with pytest.raises(ModelError):
        models.load_rating_model(spark, str(tmp_path))


def test_rejects_mismatched_weight_shapes_and_unknown_model_name(
    spark, odd_folder, small_folder
):
    model = inputs.get_plain_model_location(odd_folder).load(spark)
    with pytest.raises(ModelError, match=r"gate_bias should be \(16,\) but is \(3,\)"):
        replace(model, weights=model.weights | {"gate_bias": np.zeros(3)})
    with pytest.raises(
        ModelError, match=r"input_kernel should be \(300, 16\) but is \(8, 16\)"
    ):
        replace(
            inputs.get_plain_model_location(odd_folder),
            word_vectors=table_path(small_folder, "word_vectors"),
        ).load(spark)
    with pytest.raises(ModelError, match="no model named 'other'"):
        replace(inputs.get_plain_model_location(odd_folder), name="other").load(spark)
