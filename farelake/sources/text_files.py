"""Read text files in parallel while tracking each line's position.

Each row has `file_name`, `split` (the starting byte offset of its file split), `position` (the
0-based line index within that split) and `line_text`.
"""

import io
import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import clone_session
from farelake.sources.storage import (
    BYTE_ORDER_MARK,
    Storage,
    base_name,
    escape_glob_path,
)

_LINES_SCHEMA = "file_name string, split long, position long, line_text string"
_MIN_SPLIT_BYTES = 2**22
_READ_BYTES = 2**22

# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def is_hidden(path: str) -> bool:
    """Return whether Spark's file sources skip this file because of its name."""
    return base_name(path).startswith(("_", "."))


class TextFiles:
    """Text file reader that uses a dedicated session to limit each task to one split."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._storage = Storage(spark)
        self._sizes = {path: self._storage.size(path) for path in paths}
        bytes_per_core = (
            sum(self._sizes.values()) // spark.sparkContext.defaultParallelism
        )
        max_split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        self._split_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), max_split_bytes)
        settings = {
            "spark.sql.files.maxPartitionBytes": str(self._split_bytes),
            "spark.sql.files.openCostInBytes": str(self._split_bytes),
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        }
        self._session = clone_session(spark, settings)

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read all lines, including blank ones, from one or more of this reader's files."""
        visible_paths = [
            escape_glob_path(path) for path in paths if not is_hidden(path)
        ]
        lines_df = self._session.read.text(visible_paths).select(
            _decode_file_name(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("position"),
            F.col("value").alias("line_text"),
        )
        return reduce(
            DataFrame.union, map(self._hidden_lines, filter(is_hidden, paths)), lines_df
        )

    def _hidden_lines(self, path: str) -> DataFrame:
        """Read a hidden file with PyArrow. Each task reads the lines that start in its split."""
        uri = self._storage.arrow_uri(path)
        name = base_name(path)
        split_bytes = self._split_bytes

        # Nested so that it is pickled by value and executors don't need this package installed.
        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, file_path = FileSystem.from_uri(uri)
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                with io.BufferedReader(fs.open_input_file(file_path)) as file:
                    if start:
                        file.seek(start - 1)
                        file.readline()
                    positions, end = itertools.count(), start + split_bytes
                    while file.tell() < end and file.peek(1):
                        at_file_start = file.tell() == 0
                        data = (
                            file.read(min(end - file.tell() - 1, _READ_BYTES))
                            + file.readline()
                        )
                        data = (
                            data.removeprefix(BYTE_ORDER_MARK.encode())
                            if at_file_start
                            else data
                        )
                        lines = [
                            (
                                name,
                                start,
                                next(positions),
                                line.decode(errors="replace"),
                            )
                            for line in data.splitlines() or [b""]
                        ]
                        columns = ["file_name", "split", "position", "line_text"]
                        yield pa.record_batch(list(zip(*lines, strict=True)), columns)

        split_offsets = range(0, max(self._sizes[path], 1), split_bytes)
        splits_df = self._session.range(
            0, split_offsets.stop, split_bytes, len(split_offsets)
        )
        return splits_df.mapInArrow(read_splits, _LINES_SCHEMA)


def _decode_file_name(name: Column) -> Column:
    """Decode a percent-encoded file name from Spark, preserving literal `+` characters."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
