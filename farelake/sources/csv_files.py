"""Write a summary table as a single sorted CSV file.

A single file is written by a single task, so use this only for aggregates whose size is bounded by
the number of time periods and grid cells, never for trip-level data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.sources.storage import Storage

# By default, Spark writes values of ten million or more in scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 16


def write_csv_folder(df: DataFrame, order: Sequence[Column], output_dir: str) -> None:
    """Overwrite `output_dir` with one sorted part file, using a header and plain decimals."""
    formatted_columns = {
        name: F.call_function(
            "format_number", F.col(name), F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    sorted_df = df.coalesce(1).sortWithinPartitions(*order)
    sorted_df.withColumns(formatted_columns).write.csv(
        output_dir, mode="overwrite", header=True
    )


def write_csv_file(
    df: DataFrame, order: Sequence[Column], output_dir: str, file_name: str
) -> str:
    """Write `file_name` to `output_dir` and return its path. Readers never see a partial file."""
    storage = Storage(df.sparkSession)
    target_path = f"{output_dir}/{file_name}"
    with storage.temporary_folder(output_dir) as staging_dir:
        write_csv_folder(df, order, staging_dir)
        (part_file,) = storage.files(staging_dir, ".csv")
        storage.move(part_file.path, target_path)
    return target_path
