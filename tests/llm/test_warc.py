"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from farelake.llm.seekable import SeekableReader, SeekableWriter
from farelake.llm.warc import BundleOptions, read_index, read_pages, write_archive
from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    disable_broadcast_joins,
)
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE_HTML = "<p>é</p>" * 200


def test_seek_table_matches_spec_and_locates_each_record():
    file = io.BytesIO()
    records = [b"a" * 60, b"b" * 60, b"c" * 500, b"d"]
    writer = SeekableWriter(file, frame_bytes=100, level=3)
    locations = [writer.add(record) for record in records]
    writer.finish()
    assert locations == [(0, 0), (0, 60), (1, 0), (2, 0)]

    magic, size, *entries, num_frames, descriptor, footer_magic = struct.unpack(
        "<9IBI", file.getvalue()[-41:]
    )
    assert (magic, size, num_frames, descriptor, footer_magic) == (
        0x184D2A5E,
        33,
        3,
        0,
        0x8F92EAB1,
    )
    assert (
        entries[1::2] == [120, 500, 1]
        and sum(entries[::2]) == len(file.getvalue()) - 41
    )
    for record, (frame, offset) in zip(records, locations, strict=True):
        assert SeekableReader(file).frame(frame)[offset:].startswith(record)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(file.getvalue()[:-1]))


@pytest.fixture
def archive(spark, tmp_path):
    rows = [
        (i, f"https://example.org/{i}", generate_text(i % 50, 300)) for i in range(60)
    ]
    options = BundleOptions(frame_bytes=6000, bundle_bytes=8000)
    archive_dir = str(tmp_path / "crawl 100%")
    write_archive(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        archive_dir,
        options,
        datetime(2020, 1, 2, tzinfo=UTC),
    )
    return archive_dir


def test_standard_zstd_decoder_reads_valid_records_at_indexed_positions(spark, archive):
    entries = read_index(spark, archive).orderBy("frame", "offset").collect()
    bundles = list(Path(archive, "bundles").iterdir())
    assert len(bundles) > 2 and len({entry.record_id for entry in entries}) == 60
    assert (
        max(entry.frame for entry in entries) > 1
        and max(entry.offset for entry in entries) > 0
    )
    for bundle in bundles:
        decoder = zstandard.ZstdDecompressor()
        reader = decoder.stream_reader(bundle.read_bytes(), read_across_frames=True)
        stream = io.BytesIO(reader.read())
        for entry in (entry for entry in entries if entry.bundle == bundle.name):
            header, _, body = stream.read(entry.length).decode().partition("\r\n\r\n")
            lines = header.split("\r\n")
            assert lines[0] == "WARC/1.1" and body.endswith("\r\n\r\n")
            assert f"WARC-Record-ID: {entry.record_id}" in lines
            assert f"Content-Length: {len(body) - 4}" in lines
            assert "WARC-Date: 2020-01-02T00:00:00Z" in lines
            assert (
                ("WARC-Refers-To: " in header)
                == (len(body) < 200)
                == (entry.page_id < 10)
            )
        assert stream.read() == b""


def test_reads_only_required_frames_and_detects_corruption(spark, archive):
    entry = (
        read_index(spark, archive)
        .filter("page_id > 10 AND frame = 0")
        .sort("page_id")
        .first()
    )
    # Simulate a corrupt frame and a partially written file left by a lost executor.
    with open(Path(archive, "bundles", entry.bundle), "r+b") as file:
        file.seek(100)
        file.write(b"damage")
    Path(archive, "bundles", "lost.open").write_bytes(b"half")

    revisit_df = read_pages(spark, archive, "page_id = 3")
    assert values(revisit_df, "refers_to", "payload") == [
        (53, generate_text(3, 300).encode())
    ]
    with pytest.raises(PythonException, match="ZstdError"):
        read_pages(spark, archive, f"page_id = {entry.page_id}").collect()


def test_writing_to_existing_archive_raises(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(spark.createDataFrame([], PAGES_SCHEMA), archive)


def test_edge_case_pages_round_trip(spark, tmp_path):
    huge_payload = "long " * 1_000_000
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (None, "u", LARGE_HTML),
        (-1, "u", LARGE_HTML),
        (2, "u", LARGE_HTML),
        (2, "u", LARGE_HTML),
    ]
    rows += [
        (3, None, None),
        (4, "a b\r\nWARC-Type: é", warc_like_payload),
        (5, "", huge_payload),
    ]
    with disable_broadcast_joins(spark):
        pages = with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "content"
        )
        write_archive(pages, str(tmp_path))
        loaded_df = read_pages(spark, str(tmp_path))
        actual = values(
            loaded_df, "page_id", "record_type", "refers_to", "url", "payload"
        )
    assert actual == [
        (None, "response", None, "u", LARGE_HTML.encode()),
        (-1, "revisit", 2, "u", LARGE_HTML.encode()),
        (2, "response", None, "u", LARGE_HTML.encode()),
        (2, "response", None, "u", LARGE_HTML.encode()),
        (3, "response", None, "about:blank", b""),
        (
            4,
            "response",
            None,
            "a%20b%0D%0AWARC-Type:%20%C3%A9",
            warc_like_payload.encode(),
        ),
        (5, "response", None, "about:blank", huge_payload.encode()),
    ]
