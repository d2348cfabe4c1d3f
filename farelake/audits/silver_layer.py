"""Audits for data issues that pass the quality rules and reach the silver layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import fingerprint, min_id_by
from farelake.functions.grid import REGION_PRECISION, cell_id_of
from farelake.functions.rounding import to_scaled_integer
from farelake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
    epoch_seconds,
    from_epoch_seconds,
)
from farelake.operators.joins import Lookup
from farelake.operators.months import monthly
from farelake.operators.ranking import exact_quantiles
from farelake.operators.timelines import sessionize_spans, time_slot
from farelake.schema import COORDINATES, TOTAL_AMOUNT_COMPONENTS, PICKUP_TIME
from farelake.sources.scratch import materialize

# Near-duplicate trips have different timestamps but match on these columns.
_NEAR_DUPLICATE_KEYS = ("vendor_id", *COORDINATES, "trip_distance", "total_amount")

# Trips of at least this many miles share the last distance bin of `distribution_drift`.
_LONG_TRIP_MILES = 20


@monthly
def fare_total_audit(trips: DataFrame) -> DataFrame:
    """Report totals that don't match their components, and negative tolls, by month and vendor."""
    amount_columns = (*TOTAL_AMOUNT_COMPONENTS, "total_amount")
    cents = trips.withColumns(
        {name: to_scaled_integer(name, 2) for name in amount_columns}
    )
    diff = F.col("total_amount") - sum(map(F.col, TOTAL_AMOUNT_COMPONENTS))
    return cents.groupBy("pickup_month", "vendor_id").agg(
        F.count("*").alias("trip_count"),
        F.count_if(F.isnull(diff)).alias("unchecked_count"),
        F.count_if(diff != 0).alias("mismatch_count"),
        F.sum(F.greatest(diff, F.lit(0.0))).try_cast("long").alias("overcharged_cents"),
        F.sum(F.greatest(-diff, F.lit(0.0)))
        .try_cast("long")
        .alias("undercharged_cents"),
        F.count_if(F.col("tolls_amount") < 0).alias("negative_toll_count"),
    )


def near_duplicates(trips: DataFrame, max_shift_seconds: int = 60) -> DataFrame:
    """Find duplicate trips with shifted timestamps and map each to its cluster's first trip.

    Trips match if they have the same vendor, coordinates, distance and total and start at most
    `max_shift_seconds` apart; matches are clustered transitively. Clusters are built from one
    aggregate per time slot, which avoids a pairwise self-join and data skew from a stuck meter.
    """
    max_gap = max_shift_seconds * MICROS_PER_SECOND
    slot_keys = [*_NEAR_DUPLICATE_KEYS, "slot"]
    candidates = materialize(
        _find_duplicate_candidates(trips)
        .select("trip_id", *_NEAR_DUPLICATE_KEYS, epoch_micros(PICKUP_TIME).alias("at"))
        .withColumn("slot", time_slot("at", max_gap))
    )
    slot_stats = candidates.groupBy(*slot_keys).agg(
        F.count("*").alias("key_rows"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        min_id_by("trip_id", F.pmod("at", F.lit(max(max_gap, 1))), max_gap).alias(
            "first_id"
        ),
    )
    cluster_window = Window.partitionBy(*_NEAR_DUPLICATE_KEYS, "chain_no")
    cluster_lookup = Lookup(
        sessionize_spans(slot_stats, _NEAR_DUPLICATE_KEYS, max_gap)
        .select(
            *slot_keys,
            "key_rows",
            F.min_by("first_id", "first_at")
            .over(cluster_window)
            .alias("first_trip_id"),
            F.sum("key_rows").over(cluster_window).alias("cluster_size"),
        )
        .filter("cluster_size > 1")
    )
    duplicates = cluster_lookup.match(candidates, slot_keys, "trip_id")
    return duplicates.select("trip_id", "first_trip_id", "cluster_size")


def _find_duplicate_candidates(trips: DataFrame) -> DataFrame:
    """Keep trips whose near-duplicate key hash is not unique. This filters out most trips."""
    hashed = trips.withColumn("look", fingerprint(*_NEAR_DUPLICATE_KEYS))
    hash_counts = hashed.groupBy("look").agg(F.count("*").alias("key_rows"))
    return Lookup(hash_counts.filter("key_rows > 1")).match(hashed, ["look"], "trip_id")


def route_fare_outliers(
    trips: DataFrame,
    min_trips: int = 5,
    iqr_factor: float = 1.5,
    precision: int = REGION_PRECISION,
) -> DataFrame:
    """Find trips whose fare is more than `iqr_factor` IQRs outside their route's quartiles.

    A route is a pair of pickup and dropoff cells. Routes with fewer than `min_trips` are skipped.
    A fare exactly on an IQR fence is not an outlier.
    """
    route_keys = ["origin", "destination"]
    fares = trips.select(
        "trip_id",
        "fare_amount",
        cell_id_of("pickup", precision).alias("origin"),
        cell_id_of("dropoff", precision).alias("destination"),
    )
    quartiles = Lookup(
        exact_quantiles(
            fares, route_keys, "fare_amount", {"fare_q1": 0.25, "fare_q3": 0.75}
        )
        .withColumnRenamed("group_rows", "key_rows")
        .filter(F.col("key_rows") >= min_trips)
        .withColumn("low", _iqr_fence("fare_q1", "fare_q3", iqr_factor))
        .withColumn("high", _iqr_fence("fare_q3", "fare_q1", iqr_factor))
    )
    fare = F.col("fare_amount")
    direction = F.when(fare > F.col("high"), "high").when(fare < F.col("low"), "low")
    return (
        quartiles.match(fares, route_keys, "trip_id")
        .select(
            "trip_id",
            fare,
            F.col("key_rows").alias("route_trips"),
            "fare_q1",
            "fare_q3",
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def _iqr_fence(quartile: str, opposite_quartile: str, iqr_factor: float) -> Column:
    """Compute the IQR fence for a quartile, using decimals so rounding can't misclassify a fare."""
    near = F.col(quartile)
    far = F.col(opposite_quartile)
    exact_near, exact_far = (value.try_cast("decimal(24,10)") for value in (near, far))
    exact_fence = exact_near + (exact_near - exact_far) * F.lit(iqr_factor).cast(
        "decimal(10,4)"
    )
    fence = F.coalesce(exact_fence.cast("double"), near + (near - far) * iqr_factor)
    return F.when(near == far, near).otherwise(fence)


def vendor_feed_gaps(
    trips: DataFrame, max_gap_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `max_gap_seconds` between a vendor's consecutive pickups.

    No such gap fits inside a slot of that length, so only each slot's first and last pickup matter.
    """
    slot_stats = (
        trips.filter(F.isnotnull("vendor_id"))
        .select("vendor_id", epoch_seconds(PICKUP_TIME).alias("at"))
        .groupBy("vendor_id", time_slot("at", max_gap_seconds))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("first_at")
    return (
        slot_stats.withColumn("silent_since", F.lag("last_at").over(vendor_window))
        .select(
            "vendor_id",
            from_epoch_seconds("silent_since").alias("gap_start"),
            from_epoch_seconds("first_at").alias("gap_end"),
            (F.col("first_at") - F.col("silent_since")).alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )


@monthly
def month_completeness(trips: DataFrame) -> DataFrame:
    """Compute the cumulative share of each pickup month's trips loaded, by days after month end.

    This shows when a month's figures can be considered final, which helps set a reporting
    deadline. Trips loaded before their month ended count as day 0.
    """
    delay = F.datediff(
        F.col("ingestion_timestamp").cast("date"), F.last_day("pickup_date")
    )
    month_window = Window.partitionBy("pickup_month")
    cumulative_count = F.sum("trip_count").over(
        month_window.orderBy("days_after_month")
    )
    return (
        trips.groupBy(
            "pickup_month", F.greatest(delay, F.lit(0)).alias("days_after_month")
        )
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "loaded_share", cumulative_count / F.sum("trip_count").over(month_window)
        )
    )


@monthly
def distribution_drift(trips: DataFrame) -> DataFrame:
    """Measure each feature's drift between each month and all other months, from 0 to 1.

    The metric is the total variation distance: half the sum of the absolute differences in bin
    shares. That equals the sum of the positive differences, so a month's empty bins need no row.
    """
    features = ["pickup_hour", "payment_type", "passenger_count", "trip_distance"]
    distance_bin = F.least(F.floor("trip_distance"), F.lit(_LONG_TRIP_MILES))
    bin_counts = (
        trips.withColumn("trip_distance", distance_bin)
        .groupBy("pickup_month", *features)
        .count()
        .unpivot(["pickup_month", "count"], features, "feature", "bin")
        .groupBy("pickup_month", "feature", "bin")
        .agg(F.sum("count").alias("trips"))
        .repartition("feature")
    )
    totals = bin_counts.withColumns(
        {
            name: F.sum("trips").over(Window.partitionBy("feature", *keys))
            for name, keys in {
                "month": ["pickup_month"],
                "bin_all": ["bin"],
                "all": [],
            }.items()
        }
    )
    month_share = F.col("trips") / F.col("month")
    baseline_share = F.try_divide(
        F.col("bin_all") - F.col("trips"), F.col("all") - F.col("month")
    )
    diff = month_share - baseline_share
    return totals.groupBy("pickup_month", "feature").agg(
        F.sum("trips").alias("trip_count"),
        F.sum((diff + F.abs(diff)) / 2).alias("drift"),
    )
