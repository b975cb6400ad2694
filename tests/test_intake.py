"""Tests for ingesting reviews without primary keys and splits stored in separate directories."""

from collections import Counter

import pytest
from pyspark.sql.functions import rand
from starlex.operators import keys
from starlex.plans import clean, intake
from starlex.settings import NetworkSettings, Settings, Word2VecSettings
from starlex.sources.splits import read_splits
from starlex.sources.tables import (
    REVIEW_CONTENT_SCHEMA,
    SchemaError,
    read_table,
    require_columns,
)
from tests.support import rows_of

FAST_SETTINGS = Settings(
    word2vec=Word2VecSettings(size=8, passes=1), network=NetworkSettings(epochs=1)
)


def collect_row_counts(df):
    return Counter(map(repr, df.collect()))


def test_review_ids_are_unique_and_independent_of_order_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "_RUN_ROWS", 4)
    values = [("a", None)] * 10 + [(None, "a"), ("a", ""), ("A", None)] * 2
    df = spark.createDataFrame(values, "one string, two string")
    keyed_rows = rows_of(keys.add_review_ids(df), "review_id")
    assert keyed_rows == rows_of(
        keys.add_review_ids(df.orderBy(rand(1)).repartition(5)), "review_id"
    )
    assert len({row["review_id"] for row in keyed_rows}) == 16
    assert sorted(row["copy_number"] for row in keyed_rows) == sorted(
        [*range(1, 11), 1, 1, 1, 2, 2, 2]
    )


def test_five_column_export_requires_keys_before_cleaning(spark, odd_folder, tmp_path):
    export_path, keyed_path, splits_path = (
        str(tmp_path / name) for name in ("export", "keyed", "splits")
    )
    content_df = require_columns(
        read_table(spark, odd_folder, "raw_reviews"), REVIEW_CONTENT_SCHEMA
    )
    content_df.write.parquet(export_path)
    with pytest.raises(SchemaError, match="review_id"):
        clean.clean_and_split(spark, export_path, odd_folder, splits_path)
    assert collect_row_counts(
        intake.add_export_keys(spark, export_path, keyed_path).select(
            *content_df.columns
        )
    ) == collect_row_counts(content_df)
    assert (
        clean.clean_and_split(spark, keyed_path, odd_folder, splits_path).count()
        == content_df.count()
    )
    with pytest.raises(SchemaError, match="review_body"):
        intake.add_export_keys(spark, splits_path, keyed_path)
