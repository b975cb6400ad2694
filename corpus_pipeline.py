"""From raw documents to packed training sequences: filter by quality, deduplicate twice, and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py --tables FOLDER --output FOLDER``.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starlex.llm.jaccard import drop_near_duplicates
from starlex.llm.packing import pack_texts
from starlex.llm.quality import ACCEPTANCE_THRESHOLD, fit_quality_model
from starlex.llm.repeats import remove_repeats
from starlex.runtime import (
    ScratchSpace,
    materialize,
    temp_path_scope,
    repartition_if_small,
)
from starlex.sources import files
from starlex.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the ``labels`` table and keep the rows that meet the acceptance threshold.

    Null text is scored as an empty string. If no document has a label, all rows are kept.
    """
    model = fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return repartition_if_small(docs).filter(model.score() >= ACCEPTANCE_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id.

    Documents with no words are kept. Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 or more bytes that occurred earlier, and recompute ``n_chars``.

    Documents left with only whitespace are dropped. Null text stays null.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences with no duplicate source or text per sequence. Returns one row per chunk."""
    return pack_texts(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Only the final output is retained. ``run_with_checkpoints`` also retains the cleaned text that its chunks reference.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint every stage under ``output`` and return the results keyed by stage name.

    A rerun skips completed stages as long as the input file names, sizes and modification times are unchanged.
    Nothing is overwritten: changed inputs and retries of an interrupted stage are written to new directories.
    """
    documents_path, labels_path = (
        table_path(sf_dir, name) for name in ("documents", "labels")
    )
    files.require_no_path_overlap(spark, output, documents_path, labels_path)
    version = hashlib.sha256(
        files.fingerprint_files(spark, documents_path, labels_path).encode()
    ).hexdigest()[:16]
    docs = spark.read.parquet(documents_path)
    results = {}
    for name, stage in STAGES:
        stage_dir = f"{output}/{version}/{name}"
        attempt = files.get_latest_complete_partition(spark, stage_dir, "attempt")
        if attempt is None:
            attempt = files.get_next_partition_number(spark, stage_dir, "attempt")
            with temp_path_scope(spark):
                files.write_new_table(
                    stage(spark, docs, sf_dir), f"{stage_dir}/attempt={attempt}"
                )
        docs = results[name] = spark.read.parquet(f"{stage_dir}/attempt={attempt}")
    return results


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="where the stages' results are kept"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for name, df in run_with_checkpoints(spark, args.tables, args.output).items():
        print(f"{name}: {df.count()} rows in {df.inputFiles()[0].rpartition('/')[0]}")


if __name__ == "__main__":
    main()
