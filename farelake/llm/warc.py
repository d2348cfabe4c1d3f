"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with `bundles/*.warc.zst` and a Parquet `index` that maps each record ID
to its bundle, frame and offset within that frame. Tasks write the bundles through Arrow's
filesystem API. The index is committed last and lists only bundles from successful tasks, so
orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.frames import store, join_results
from farelake.llm.seekable import SeekableReader, SeekableWriter
from farelake.llm.tasks import (
    Columns,
    as_bytes,
    map_batches,
    iter_rows,
    hash_repartition,
    num_tasks_for,
)
from farelake.sources.storage import Storage, escape_glob_path

# WARC profile for a revisit record whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"

_INDEX_SCHEMA = (
    "record_id string, page_id long, record_type string,"
    " bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, record_type string,"
    " url string, refers_to_record string, payload binary"
)
_RECORDS_PER_BUNDLE = 100_000
_FRAMES_PER_READ = 4
_READ_BYTES_PER_TASK = 2**28


@dataclass(frozen=True)
class BundleOptions:
    """Bundle write options. Smaller frames trade compression for cheaper single-record reads."""

    min_revisit_bytes: int = 1000
    frame_bytes: int = 2**18
    bundle_bytes: int = 2**28
    compression_level: int = 3


class _Capture(NamedTuple):
    page_id: int | None
    url: bytes | None
    payload: bytes
    original_id: int | None


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    options: BundleOptions = BundleOptions(),
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one record per row of `page_id`, `url` and `html`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response, and the others as revisits that refer to it and omit the payload.
    Smaller pages are always responses.

    Null HTML becomes an empty payload, and a page is never split across frames. Spaces, control
    characters and non-ASCII characters in a URL are percent-encoded; a missing URL becomes
    `about:blank`. A page with a null ID is a response that no revisit refers to. Record IDs are
    derived from the page ID and payload, so duplicate rows produce duplicate records. Extra
    columns are ignored.
    """
    bundles = Storage(pages.sparkSession).arrow_uri(f"{archive_dir}/bundles")
    payload = as_bytes(F.coalesce("html", F.lit(""))).alias("payload")
    captures = pages.select(
        F.col("page_id").cast("long"), as_bytes("url").alias("url"), payload
    )

    is_large = F.octet_length("payload") >= options.min_revisit_bytes
    content_hash = F.when(is_large, F.unhex(F.sha2("payload", 256)))
    duplicate_groups = (
        captures.filter(is_large)
        .groupBy(content_hash.alias("content"))
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
    )

    def resolve_original_id(match: Column) -> Column:
        is_revisit = F.col("page_id") < match.last_id
        return F.struct(F.when(is_revisit, match.last_id).alias("original_id"))

    captures = join_results(
        captures, duplicate_groups, {"content": content_hash}, resolve_original_id
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, bundles=bundles, options=options, date=date
    )
    map_batches(captures, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of each record's `record_id`, `page_id`, `record_type` and location."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        escape_glob_path(f"{archive_dir}/index")
    )


def read_records(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for the given index entries, fetching only the frames that contain them."""
    spark = entries.sparkSession
    locations = entries.select("bundle", "frame", "offset", "length")
    num_tasks = num_tasks_for(
        spark, locations.agg(F.sum("length")).first()[0], _READ_BYTES_PER_TASK
    )
    partitioned = hash_repartition(
        locations, num_tasks, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    read_partition = partial(
        _read_indexed_records,
        bundles=Storage(spark).arrow_uri(f"{archive_dir}/bundles"),
    )
    return map_batches(
        partitioned.sortWithinPartitions("bundle", "frame"),
        read_partition,
        _RECORD_SCHEMA,
    )


def read_pages(
    spark: SparkSession, archive_dir: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read the records whose index entries match `predicate`, each with its full `payload`.

    Revisits are resolved to the referenced response's payload, with its page ID in `refers_to`.
    """
    index = read_index(spark, archive_dir)
    is_revisit = F.col("record_type") == "revisit"
    responses = read_records(index.filter(predicate).filter(~is_revisit), archive_dir)
    revisits = store(
        read_records(index.filter(predicate).filter(is_revisit), archive_dir)
    )

    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    entries = (
        index.filter(~is_revisit)
        .join(referenced_ids, "record_id")
        .dropDuplicates(["record_id"])
    )
    resolved = join_results(
        revisits,
        read_records(store(entries), archive_dir).select(
            "record_id", "page_id", "payload"
        ),
        {"record_id": F.col("refers_to_record")},
        lambda match: F.struct(
            match.payload.alias("payload"), match.page_id.alias("refers_to")
        ),
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_bundles(
    batches: Iterator[pa.RecordBatch], bundles: str, options: BundleOptions, date: str
) -> Iterator[Columns]:
    fs, bundle_dir = FileSystem.from_uri(bundles)
    captures = map(_Capture._make, iter_rows(batches))
    for first_capture in captures:
        fs.create_dir(bundle_dir)
        temp_path = f"{bundle_dir}/{uuid.uuid4().hex}.open"
        entries = []
        with fs.open_output_stream(temp_path) as file:
            writer = SeekableWriter(
                file, options.frame_bytes, options.compression_level
            )
            for capture in chain([first_capture], captures):
                record_id, record_type, record = _format_record(capture, date)
                location = writer.add(record)
                entries.append(
                    (record_id, capture.page_id, record_type, *location, len(record))
                )
                if (
                    file.tell() >= options.bundle_bytes
                    or len(entries) == _RECORDS_PER_BUNDLE
                ):
                    break
            writer.finish()
        # Derive the name from the partition ID and content so a task retry overwrites its bundle.
        bundle_key = repr((TaskContext.get().partitionId(), entries)).encode()
        bundle_name = f"{hashlib.sha256(bundle_key).hexdigest()[:32]}.warc.zst"
        fs.move(temp_path, f"{bundle_dir}/{bundle_name}")
        record_ids, page_ids, record_types, *location_columns = zip(
            *entries, strict=True
        )
        yield record_ids, page_ids, record_types, [bundle_name] * len(
            entries
        ), *location_columns


def _format_record(capture: _Capture, date: str) -> tuple[str, str, bytes]:
    """Serialize a capture as a WARC record and return its ID, type and bytes."""
    digest = f"sha1:{base64.b32encode(hashlib.sha1(capture.payload).digest()).decode()}"

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}#{page_id}').urn}>"

    is_revisit = capture.original_id is not None
    body = b"" if is_revisit else capture.payload
    block = _HTTP_HEADER_TEMPLATE % len(capture.payload) + _DOUBLE_CRLF + body
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(capture.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture.url or _PLACEHOLDER_URL, punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(capture.original_id) if is_revisit else None,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
    )


def _read_indexed_records(
    batches: Iterable[pa.RecordBatch], bundles: str
) -> Iterator[Columns]:
    fs, bundle_dir = FileSystem.from_uri(bundles)
    for bundle_name, bundle_entries in groupby(iter_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = reader.frame(frame_index)
                records = (
                    frame[offset : offset + length]
                    for *_, offset, length in frame_entries
                )
                yield list(zip(*map(_parse_record, records), strict=True))


def _parse_record(record: bytes) -> tuple:
    header, _, rest = record.partition(_DOUBLE_CRLF)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The index points to something that is no WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return (
        fields["WARC-Record-ID"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Type"],
        fields["WARC-Target-URI"],
        fields.get("WARC-Refers-To"),
        rest[: int(fields["Content-Length"])].partition(_DOUBLE_CRLF)[2],
    )
