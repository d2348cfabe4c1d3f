"""Deduplicate valid rows by trip key and match them against stored trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import fingerprint, quoted
from farelake.operators.joins import Lookup
from farelake.schema import PICKUP_TIME, TRIP_DETAIL_COLUMNS, TRIP_KEY

# Keep the duplicate that sorts first by delivery month and file name. Ingestion time is ignored,
# so the contents of the lake don't depend on the order in which files were loaded.
FIRST_DELIVERED_ORDER = ("ref_month", "source_file")

# Non-null form of the trip key. Pickup time is first because a selective leading key sorts fastest.
_DEDUP_KEY = [*(name for name in TRIP_KEY if name != "vendor_id"), "_vendor"]

# The vendor is the only nullable part of a valid key. This sentinel can't collide with a 32-bit ID.
_NULL_VENDOR_SENTINEL = 2**32

SortOrder = Sequence[Column | str]


def deduplicate_trips(
    rows: DataFrame,
    prefer: SortOrder = FIRST_DELIVERED_ORDER,
    gathered_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row for each trip key, ordered by `prefer`.

    A row hash breaks remaining ties, so the result doesn't depend on input partitioning. Spark
    also applies the rank limit before the shuffle, so a meter that sent the same row a billion
    times costs only one shuffled row per task.

    If the input is already partitioned by helper columns that are equal across duplicates, list
    them in `gathered_by` to avoid another shuffle. These columns are dropped from the result.
    """
    return _keep_first_per_key(rows, prefer, *gathered_by).drop("_vendor", *gathered_by)


def drop_copies_by_day(
    rows: DataFrame, busy_days: DataFrame | None = None
) -> DataFrame:
    """Deduplicate trips and partition them by day for writing, in a single shuffle.

    `busy_days` gives the number of `slices` to split each `day` into, by a hash of the trip key.
    Unlike `deduplicate_trips`, this shuffles every duplicate.
    """
    with_day = rows.withColumn("_day", F.col(PICKUP_TIME).cast("date"))
    if busy_days is None:
        with_day = with_day.withColumn("_slices", F.lit(1))
    else:
        with_day = Lookup(busy_days).attach(
            with_day, ["_day"], {"day": "_day", "slices": "_slices"}
        )
    partition_key = F.xxhash64(
        "_day", F.pmod(fingerprint(*TRIP_KEY), F.coalesce("_slices", F.lit(1)))
    )
    partitioned = with_day.select(
        *map(quoted, rows.columns), partition_key.alias("_part")
    ).repartition("_part")
    return _keep_first_per_key(partitioned, FIRST_DELIVERED_ORDER, "_part").drop(
        "_vendor", "_part"
    )


def deduplicate_and_join(
    rows: DataFrame, stored: DataFrame, prefer: SortOrder = FIRST_DELIVERED_ORDER
) -> DataFrame:
    """Deduplicate trips and left-join the non-key columns of `stored`, null for new trips.

    The join reuses the partitioning of the deduplication, so the wide rows are shuffled only once.
    """
    joined = _keep_first_per_key(rows, prefer).join(
        _with_vendor_key(stored).drop("vendor_id"), _DEDUP_KEY, "left"
    )
    return joined.select(*map(quoted, dict.fromkeys(rows.columns + stored.columns)))


def find_new_trips(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first delivered row for each trip that is not in `stored`.

    An anti join is avoided because the optimizer would push it below the deduplication, sending
    all duplicates of a trip to one task.
    """
    stored_keys = stored.select(*TRIP_KEY, F.lit(True).alias("_is_stored"))
    return (
        deduplicate_and_join(rows, stored_keys)
        .filter("_is_stored IS NULL")
        .drop("_is_stored")
    )


def _with_vendor_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_vendor", F.coalesce("vendor_id", F.lit(_NULL_VENDOR_SENTINEL))
    )


def _keep_first_per_key(
    rows: DataFrame, prefer: SortOrder, *gathered_by: str
) -> DataFrame:
    extra_columns = (
        name
        for name in rows.columns
        if name not in (*TRIP_KEY, *TRIP_DETAIL_COLUMNS, *gathered_by)
    )
    sort_keys = (
        *prefer,
        fingerprint(*TRIP_DETAIL_COLUMNS),
        fingerprint(*extra_columns),
    )
    row_num = F.row_number().over(
        Window.partitionBy(*_DEDUP_KEY, *gathered_by).orderBy(*sort_keys)
    )
    return (
        _with_vendor_key(rows)
        .withColumn("_copy", row_num)
        .filter("_copy = 1")
        .drop("_copy")
    )
