"""Tests for the corpus pipeline, where each stage operates on the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from starlex.runtime import materialize
from starlex.sources.tables import table_path
from tests.llm.brute_force import assert_packed, token_count
from tests.llm.samples import replace_random_words, generate_text


def write_labels(folder, quality_by_doc_id):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.table(
            [list(quality_by_doc_id), list(quality_by_doc_id.values())], schema=schema
        ),
        table_path(folder, "labels"),
    )


def test_removes_low_quality_and_duplicate_text_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_texts = {doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(60)}
    # Synthetic low-quality documents, duplicates and a repeated passage.
    low_quality_texts = {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    unique_text = generate_text(200, 100) + "x"
    repeated_passage = " ".join(clean_texts[3].split()[20:80])
    texts = (
        clean_texts
        | low_quality_texts
        | {
            200: clean_texts[1],
            201: replace_random_words(clean_texts[2], 2, 0),
            202: f"{unique_text} {repeated_passage}",
        }
    )
    table = pa.table(
        {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "source": [f"s{doc_id % 9}" for doc_id in texts],
        }
    )
    pq.write_table(table, table_path(tmp_path, "documents"))
    write_labels(
        tmp_path,
        {
            doc_id: int(doc_id in clean_texts)
            for doc_id in [*clean_texts, *low_quality_texts]
            if doc_id % 4
        },
    )

    token_counts = {
        doc_id: token_count(text)
        for doc_id, text in (clean_texts | {202: unique_text}).items()
    }
    assert_packed(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), token_counts, 1024
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_stages_preserve_schema_of_edge_case_and_empty_tables(
    spark, tmp_path, request, table
):
    write_labels(tmp_path, {})
    input_docs = docs = request.getfixturevalue(table).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
    rows = docs.collect()
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert_packed(packed, {row.doc_id: token_count(row.text) for row in rows}, 1024)


def test_failed_run_resumes_and_new_input_invalidates_checkpoints(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            fault_injection = (
                raise_error("stopped while writing").isNull()
                if len(started_stages) == 2
                else lit(True)
            )
            return docs.filter(fault_injection & (col("doc_id") != doc_id))

        return f"without_{doc_id}", stage

    def run():
        results = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return {
            name: sorted(row.doc_id for row in df.collect())
            for name, df in results.items()
        }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(1), make_filter_stage(2)]
    )
    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), table_path(tmp_path, "documents"))
    write_labels(tmp_path, {})
    with pytest.raises(PySparkException, match="stopped while writing"):
        run()
    assert run() == run() == {"without_1": [2, 3], "without_2": [3]}
    assert started_stages == [1, 2, 2]

    pq.write_table(
        pa.table({"doc_id": [1, 2, 3, 4]}), table_path(tmp_path, "documents")
    )
    assert run() == {"without_1": [2, 3, 4], "without_2": [3, 4]}
