"""Read CSV files from the landing directory, parsing each according to its own header."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.columns import quoted
from farelake.functions.csv_fields import parse_fields, parse_header, is_blank
from farelake.functions.file_names import (
    DELIVERY_SUFFIX,
    delivery_month,
    delivery_month_of,
)
from farelake.functions.times import to_utc_ntz
from farelake.operators.joins import Lookup
from farelake.schema import (
    LINEAGE_TYPES,
    RAW_SOURCE_COLUMNS,
    REQUIRED_COLUMNS,
    raw_name,
)
from farelake.sources.scratch import materialize
from farelake.sources.storage import Storage, StoredFile, base_name
from farelake.sources.text_files import TextFiles

log = logging.getLogger(__name__)

_HEADER_READER_THREADS = 32

# The lake populates these columns, so source columns with the same name are renamed.
_RESERVED_NAMES = (*LINEAGE_TYPES, "trip_id")


def list_delivery_files(spark: SparkSession, landing_dir: str) -> list[StoredFile]:
    """List the `.csv` files to ingest from `landing_dir` (case-sensitive, non-recursive)."""
    files = Storage(spark).files(landing_dir, DELIVERY_SUFFIX)
    if not files:
        raise FileNotFoundError(f"No {DELIVERY_SUFFIX} file to load in {landing_dir}")
    return files


def list_delivery_files_by_month(
    spark: SparkSession, landing_dir: str
) -> dict[str, list[StoredFile]]:
    """Group the files to ingest by the month in their file name."""
    files_by_month = defaultdict(list)
    for file in list_delivery_files(spark, landing_dir):
        files_by_month[delivery_month_of(base_name(file.path))].append(file)
    return dict(files_by_month)


def read_delivery(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-blank data line as a raw row of strings and add lineage columns.

    Fields map to columns by position, so a single scan over files with different headers would
    misalign values. Files are therefore scanned once per distinct header and unioned by lowercase
    column name. Missing standard columns are filled with nulls, and extra columns are preserved.
    """
    layouts = defaultdict(list)
    for path, (position, header) in _read_headers(spark, paths).items():
        layouts[position, _parse_column_names(header)].append(path)
    for (_, names), files in layouts.items():
        missing = [
            name for name in REQUIRED_COLUMNS if not {name, raw_name(name)} & set(names)
        ]
        if missing:
            log.warning(
                "No %s in %s", ", ".join(missing), ", ".join(map(base_name, files))
            )

    columns = list(
        dict.fromkeys(chain(RAW_SOURCE_COLUMNS, *(names for _, names in layouts)))
    )
    reader = TextFiles(spark, paths)
    dfs = (
        _parse_lines(reader.lines(files), *layout, columns)
        for layout, files in layouts.items()
    )
    return reduce(DataFrame.union, dfs).withColumns(
        {
            "ingestion_timestamp": to_utc_ntz(F.current_timestamp()),
            "ref_month": delivery_month("source_file"),
        }
    )


def read_file_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return `file_id`, `file_name` and `header` for each file directly under `landing_dir`.

    Files that would not be ingested are listed with an empty header and are not opened.
    """
    paths = [file.path for file in Storage(spark).files(landing_dir)]
    headers = _read_headers(
        spark, [path for path in paths if path.endswith(DELIVERY_SUFFIX)]
    )
    files_df = spark.createDataFrame(
        [(base_name(path), headers.get(path, (0, None))[1] or "") for path in paths],
        "file_name string, header string",
    )
    return files_df.select(F.xxhash64("file_name").alias("file_id"), "*")


def read_file_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return `file_id`, `line_no` and `line_text` for lines after the header in each source file.

    Line numbers are 1-based, as in an editor. Lines are numbered within each input split and then
    offset using a lookup table with one row per split, so no file is forced through a single task.
    """
    paths = [file.path for file in list_delivery_files(spark, landing_dir)]
    lines_df = materialize(TextFiles(spark, paths).lines(paths), reader=spark)
    lines_df = lines_df.withColumn("file_id", F.xxhash64("file_name"))
    file_window = Window.partitionBy("file_id")
    split_offset = F.sum("lines").over(file_window.orderBy("split")) - F.col("lines")
    splits_df = (
        lines_df.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.when(~is_blank("line_text"), F.col("position"))).alias(
                "first_filled"
            ),
        )
        .withColumn("shift", split_offset + 1)
        .withColumn(
            "header_no", F.min(F.col("first_filled") + F.col("shift")).over(file_window)
        )
    )
    return (
        Lookup(splits_df)
        .attach(lines_df, ["file_id", "split"])
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .filter("line_no > header_no")
        .select("file_id", "line_no", "line_text")
    )


def _read_headers(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, tuple[int, str | None]]:
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        return dict(zip(paths, pool.map(Storage(spark).first_line, paths), strict=True))


def _parse_column_names(header: str | None) -> tuple[str, ...]:
    if header is None:
        return RAW_SOURCE_COLUMNS
    names = []
    for position, field in enumerate(parse_header(header), start=1):
        name = field.lower() or f"column_{position}"
        names.append(f"delivered_{name}" if name in _RESERVED_NAMES else name)
    return tuple(names)


def _parse_lines(
    df: DataFrame,
    header_position: int,
    header_names: tuple[str, ...],
    output_columns: list[str],
) -> DataFrame:
    """Parse lines from files that share a header into `output_columns` plus `source_file`."""
    is_data = F.expr(f"split > 0 OR position > {header_position}") & ~is_blank(
        "line_text"
    )
    parsed_df = df.filter(is_data).select(
        "file_name", parse_fields("line_text").alias("fields")
    )
    fields = {
        name: f"nullif(get(fields, {header_names.index(name)}), '')"
        for name in header_names
    }
    exprs = [
        f"{fields.get(name, 'string(NULL)')} AS {quoted(name)}"
        for name in output_columns
    ]
    return parsed_df.selectExpr(*exprs, "file_name AS source_file")
