"""Write web pages as compressed WARC archives, and read them in parallel by byte range."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.llm.batches import split_batches_by_size
from starlex.llm.rows import text_or_empty
from starlex.llm.task_files import (
    create_file_atomically,
    create_empty_folder,
    open_file,
)
from starlex.llm.warc_records import (
    WarcReader,
    WarcRecord,
    format_header,
    parse_header,
    compress_record,
)
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import (
    ScratchSpace,
    materialize,
    get_parallelism,
    repartition_if_small,
)

WARC_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date string, url string, page_id bigint, "
    "refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) into a new ``folder``, one file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response record, and the others as revisit records that reference it and have no payload. Page ids are stored in
    the extension fields ``Page-ID`` and ``Refers-To-Page-ID``. Records are timestamped with ``captured_at``, which
    defaults to the current time.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Spaces and control characters
    in a url are percent-encoded. A row with a null id becomes a response that is never referenced. Duplicate rows
    produce duplicate records.

    Returns the ``file``, ``n_records`` and ``n_bytes`` of each archive.
    """
    spark = pages.sparkSession
    uri = create_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = repartition_if_small(
        pages.select(
            col("page_id").cast("bigint"), text_or_empty("url").alias("url"), payload
        )
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    with ScratchSpace(spark) as scratch:
        revisits = _find_revisits(
            pages.where(length("payload") >= min_revisit_bytes), scratch
        )
        records = pages.join(revisits, ["page_id", "digest"], "left")
        write_partition = partial(_write_warc_file, uri, date, level)
        return materialize(
            records.mapInArrow(
                write_partition, "file string, n_records bigint, n_bytes bigint"
            )
        )


def _find_revisits(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the id and digest of each page that duplicates a payload, with the id and url of its ``original``."""
    digests = scratch.store(
        pages.select("page_id", "url", "digest").where(col("page_id").isNotNull())
    )
    original = F.min(struct("page_id", "url")).alias("original")
    originals = digests.groupBy("digest").agg(original, count("*").alias("count"))
    duplicates = salted_join_by_count(
        digests.drop("url"),
        scratch.store(originals.where("count > 1")),
        ["digest"],
        ["page_id"],
    )
    return scratch.store(
        duplicates.where("page_id != original.page_id").drop("count").distinct()
    )


def _make_record_id(folder: str, page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by any task."""
    name = f"{folder} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _get_target_uri(page: dict[str, Any]) -> str:
    return (
        _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _build_record(
    page: dict[str, Any], folder: str, date: str
) -> tuple[dict[str, object], bytes]:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(folder, page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    if not original:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(folder, original, page["digest"]),
        "WARC-Refers-To-Target-URI": _get_target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _write_warc_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist()
        for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES)
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    file_uri = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = n_bytes = 0
    with create_file_atomically(file_uri) as stream:
        for page in chain([first_page], pages):
            n_bytes += stream.write(
                compress_record(*_build_record(page, folder, date), level)
            )
            n_records += 1
    yield pa.record_batch(
        {"file": [file_uri], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` (a file, folder or glob) into one ``WARC_RECORD_SCHEMA`` row per record.

    Files are divided into splits of ``split_bytes``, with no index required. Each task scans its split for the first
    record and reads the records that start in it, so one large archive parallelises as well as many small ones.

    ``payload`` is the record block without its HTTP header. Revisit records have a null payload and report the size
    and digest they declare for the original payload. All other digests are computed, as ``sha256:<hex>``. Missing
    fields are null. A file that is corrupt or not compressed per record raises ``CorruptWarcError``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select(
        col("_metadata.file_path").alias("file"), explode(starts).alias("start")
    )
    read_partition = partial(
        _read_splits,
        split_bytes,
        to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA)),
    )
    return splits.repartition(max(splits.count(), get_parallelism(spark))).mapInArrow(
        read_partition, WARC_RECORD_SCHEMA
    )


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and _INTEGER_PATTERN.fullmatch(text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _record_to_row(file_uri: str, record: WarcRecord) -> dict[str, Any]:
    get_field = record.fields.get
    is_http = get_field("content-type", "").startswith("application/http")
    http_fields, payload = parse_header(record.block) if is_http else ({}, record.block)
    if get_field("warc-type") == "revisit":
        payload = None
        size = _parse_int64(http_fields.get("content-length"))
        digest = get_field("warc-payload-digest")
    else:
        size = len(payload)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return {
        "file": file_uri,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": _parse_int64(get_field("page-id")),
        "refers_to": _parse_int64(get_field("refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _read_splits(
    split_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["file"]) as file:
            for record in WarcReader(file, split["file"]).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["file"], record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
