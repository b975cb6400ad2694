"""Tests that each stream gives the same result in a single batch as in micro-batches with a restart and replay."""

import re
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starlex.functions.columns import TOKENS_COLUMN
from starlex.plans.clean import ReviewStore
from starlex.queries import inputs, streams, streams_sql
from starlex.queries.reviews import clean_and_split
from starlex.runtime import materialize
from starlex.sources.splits import read_splits
from starlex.sources.tables import read_table, table_path
from starlex.streaming import monitors, reviews
from starlex.streaming.feeds import FileStreamSource, deduplicate_within_arrow_batches
from tests.support import assert_same_table, get_physical_plan, run_sql


def run_stream_with_restart(spark, folder, table_name, tmp_path, start_stream, *args):
    """Stream a table as three files, simulating a crash before the second micro-batch commits so that it is replayed."""
    arrow_table = pq.read_table(table_path(folder, table_name))
    rows_per_file = arrow_table.num_rows // 3 + 1
    source_dir = tmp_path / "arriving"
    checkpoint_dir = tmp_path / "checkpoint"
    source_dir.mkdir()
    source = FileStreamSource(str(source_dir), str(checkpoint_dir), files_per_batch=1)

    for file_index in (2, 0):
        pq.write_table(
            arrow_table.slice(file_index * rows_per_file, rows_per_file),
            source_dir / f"{file_index}.parquet",
        )
    start_stream(spark, source, *args).awaitTermination()
    for name in ("1", ".1.crc"):
        (checkpoint_dir / "commits" / name).unlink()

    pq.write_table(
        arrow_table.slice(rows_per_file, rows_per_file), source_dir / "1.parquet"
    )
    restarted_query = start_stream(spark, source, *args)
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        1,
        2,
    ]


def test_clean_and_split(spark, odd_folder, tmp_path):
    cleaner = inputs.load_cleaner(spark, odd_folder)
    output_path = f"{tmp_path}/splits"
    run_stream_with_restart(
        spark,
        odd_folder,
        "raw_reviews",
        tmp_path,
        reviews.clean_and_split,
        cleaner,
        output_path,
    )
    expected_df = clean_and_split(spark, odd_folder).distinct()
    assert_same_table(read_splits(spark, output_path).toArrow(), expected_df.toArrow())
    assert_same_table(
        streams.stream_clean_and_split(spark, odd_folder).toArrow(),
        expected_df.toArrow(),
    )
    assert (
        spark.read.parquet(f"{output_path}/split=test").count()
        == expected_df.filter("split = 'test'").count()
    )


def test_score_edits(spark, odd_folder, tmp_path):
    cleaner = inputs.load_cleaner(spark, odd_folder)
    model = inputs.get_plain_model_location(odd_folder).load(spark)
    output_path = f"{tmp_path}/scores"
    run_stream_with_restart(
        spark,
        odd_folder,
        "review_edits",
        tmp_path,
        reviews.score_edits,
        cleaner,
        model,
        output_path,
    )
    single_batch_result = streams.stream_score_reviews(spark, odd_folder).toArrow()
    assert_same_table(
        reviews.read_edit_scores(spark, output_path).toArrow(),
        single_batch_result,
        tolerance=1e-6,
    )


def test_merge_edits(spark, odd_folder, tmp_path):
    store = ReviewStore(
        spark, f"{tmp_path}/table", inputs.load_cleaner(spark, odd_folder)
    )
    run_stream_with_restart(
        spark, odd_folder, "review_edits", tmp_path, reviews.merge_edits, store
    )
    actual_df = store.versions().select(
        "review_id", "edit_id", "withdrawn", "star_rating", TOKENS_COLUMN
    )
    assert_same_table(
        actual_df.toArrow(), streams.stream_merge_edits(spark, odd_folder).toArrow()
    )


def test_word_counts(spark, odd_folder, tmp_path):
    output_path = f"{tmp_path}/counts"
    run_stream_with_restart(
        spark, odd_folder, "token_reviews", tmp_path, monitors.count_words, output_path
    )
    actual_df = monitors.read_frequent_words(
        spark, output_path, read_table(spark, odd_folder, "word_vectors"), 5
    )
    assert_same_table(
        actual_df.toArrow(), streams.stream_word_counts(spark, odd_folder).toArrow()
    )


def test_daily_errors(spark, odd_folder, tmp_path):
    output_path = f"{tmp_path}/errors"
    run_stream_with_restart(
        spark,
        odd_folder,
        "score_log",
        tmp_path,
        monitors.track_daily_errors,
        output_path,
    )
    single_batch_result = streams.stream_daily_mse(spark, odd_folder).toArrow()
    assert_same_table(
        monitors.read_daily_errors(spark, output_path).toArrow(), single_batch_result
    )


def test_hot_keys_are_deduplicated_without_sending_text_to_python(spark):
    # Consecutive keys this large are equal as floats, so a null in the column must not trigger a cast to float.
    keys = [None, 1 << 62, (1 << 62) + 1]
    key_col = lit(keys)[(col("id") % len(keys)).cast("int")]
    skewed_df = spark.range(3000, numPartitions=2).select(
        key_col.alias("key"), F.hex("id").alias("text")
    )
    deduplicated_df = deduplicate_within_arrow_batches(materialize(skewed_df), "key")
    assert [row.key for row in deduplicated_df.collect()] == keys * 2
    assert re.search(
        r"ArrowEvalPython \[is_first\(key#\d+L\)", get_physical_plan(deduplicated_df)
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_folder, tmp_path
):
    source_path = shutil.copy(table_path(odd_folder, "score_log"), tmp_path)
    query = monitors.track_daily_errors(
        spark,
        FileStreamSource(str(source_path), f"{tmp_path}/checkpoint"),
        f"{tmp_path}/errors",
    )
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_with_trigger_interval_picks_up_new_files(spark, odd_folder, tmp_path):
    arrow_table = pq.read_table(table_path(odd_folder, "score_log"))
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()
    source = FileStreamSource(
        str(source_dir), f"{tmp_path}/checkpoint", interval="100 milliseconds"
    )
    query = monitors.track_daily_errors(spark, source, f"{tmp_path}/errors")
    try:
        for batch_id, batch in enumerate([arrow_table[:500], arrow_table[500:]]):
            pq.write_table(batch, tmp_path / "upload")
            (tmp_path / "upload").rename(source_dir / f"{batch_id}.parquet")
            while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
                query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(streams_sql.DAILY_MSE_SQL, odd_folder)
    assert_same_table(
        monitors.read_daily_errors(spark, f"{tmp_path}/errors").toArrow(), expected
    )
