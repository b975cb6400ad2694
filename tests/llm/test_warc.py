"""Tests for WARC archives: round trips and reads from arbitrary byte ranges."""

import gzip
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlex.llm import queries
from starlex.llm.queries_sql import ARCHIVED_PAGES_SQL
from starlex.llm.task_files import create_file_atomically
from starlex.llm.warc import read_warc, write_warc
from starlex.llm.warc_records import WarcReader, CorruptWarcError, compress_record
from starlex.sources.tables import table_path
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import SimulatedJobFailure, assert_same_table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_member(block, level=6):
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    splits = (
        (WarcReader(pa.BufferReader(data), "file"), start)
        for start in range(0, len(data), split_bytes)
    )
    return [
        record.block
        for reader, start in splits
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 100_000])
def test_reads_each_record_exactly_once_for_any_split_size(size):
    # When stored uncompressed, these blocks embed spurious gzip magic bytes and complete nested archives in the file.
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        make_warc_member(b"inner") * 3,
        gzip.compress(b"WARC/1.1\r\n"),
        b"WARC/1.1\r\n\r\n",
    ]
    data = b"".join(
        make_warc_member(block, level) for level in (6, 0) for block in blocks
    )
    assert read_in_ranges(data, size) == blocks * 2


@pytest.mark.parametrize("size", [8190, 8191, 8192, 50_000])
def test_reads_records_and_nested_archives_spanning_many_splits(size):
    rng = random.Random(0)
    nested_archive = b"".join(make_warc_member(rng.randbytes(5000)) for _ in range(40))
    blocks = [
        b"first",
        nested_archive,
        rng.randbytes(1_200_000),
        *(rng.randbytes(900) for _ in range(200)),
    ]
    assert read_in_ranges(b"".join(map(make_warc_member, blocks)), size) == blocks


@pytest.mark.parametrize("size", [100, 1000, 100_000])
def test_corrupt_member_always_raises(size):
    members = [
        make_warc_member(generate_text(index, 50).encode()) for index in range(20)
    ]
    for corrupt_index in (0, 7, 19):
        # Deliberately corrupt the archive by truncating one gzip member.
        with pytest.raises(CorruptWarcError):
            read_in_ranges(
                b"".join(
                    member[:-5] if index == corrupt_index else member
                    for index, member in enumerate(members)
                ),
                size,
            )


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_html, short_html = "é" * 50, "x" * 99
    rows = [
        (7, "http://a", long_html),
        (-3, "http://b", long_html),
        (9, None, long_html),
        (9, None, long_html),
        (None, "", long_html),
    ]
    rows += [
        (1, "http://c d\r\nWARC-Type: revisit", short_html),
        (2, "http://é", short_html),
        (4, "u", None),
        (5, "u", ""),
    ]
    rows += [(6, "u", "\r\n\r\nWARC/1.1\r\n\x00" + generate_text(0, 60_000))]
    folder = tmp_path / "with space"
    files = write_warc(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), str(folder)
    ).collect()
    assert sum(file.n_records for file in files) == len(rows)

    records = read_warc(spark, str(folder), split_bytes=20_000).collect()
    normalized_urls = {
        None: "about:blank",
        "": "about:blank",
        rows[5][1]: "http://c%20d%0D%0AWARC-Type:%20revisit",
    }
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        content = (
            ("revisit", -3, None) if page_id in (7, 9) else ("response", None, payload)
        )
        expected.append(
            (page_id, normalized_urls.get(url, url), len(payload), *content)
        )
    actual = [
        (
            record.page_id,
            record.url,
            record.payload_bytes,
            record.record_type,
            record.refers_to,
            record.payload,
        )
        for record in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.iterdir()
    ).decode()
    assert (
        decompressed.count(
            f"WARC-Refers-To: {next(record.record_id for record in records if record.page_id == -3)}"
        )
        == 3
    )


def test_failed_write_attempt_is_not_visible_to_readers(spark, tmp_path):
    uri = (tmp_path / "part.warc.gz").as_uri()
    with pytest.raises(SimulatedJobFailure), create_file_atomically(uri) as stream:
        stream.write(make_warc_member(b"lost")[:-3])
        raise SimulatedJobFailure
    for _ in range(2):
        with create_file_atomically(uri) as stream:
            stream.write(make_warc_member(b"kept"))
    assert [record.payload for record in read_warc(spark, str(tmp_path)).collect()] == [
        b"kept"
    ]


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_query_matches_sql(spark, small_folder, tmp_path):
    source_pages = pq.read_table(table_path(small_folder, "pages"))
    pages = pa.concat_tables(
        [source_pages, source_pages[:40], source_pages[:5]]
    ).set_column(0, "page_id", [range(len(source_pages) + 45, 0, -1)])
    pq.write_table(pages, table_path(tmp_path, "pages"))
    assert_same_table(
        queries.warc_round_trip(spark, str(tmp_path)).toArrow(),
        pa.table(duckdb.sql(ARCHIVED_PAGES_SQL)),
    )
