"""Anomaly scoring for implausible trips that fixed data quality rules cannot detect.

In most faulty trips, distance, time, location and amounts are individually valid, but their ratios
are not. The normal range of each ratio is estimated from a trip's peer group: trips with the same
rate code and a similar straight-line distance. The range is based on quantiles, so outliers in the
peer group don't widen it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import METRES_PER_MILE, straight_line_metres
from farelake.operators.joins import Lookup

ANOMALY_THRESHOLD = 6.0
MIN_PEERS = 50

_QUANTILES = [0.1, 0.5, 0.9]
_GLOBAL_GROUP_KEY = 0

# Histogram bin width in log space, giving the ratios a resolution of 0.5%.
_BIN_WIDTH = 0.005

# Z-score of the 90th percentile of a normal distribution.
_Z_SCORE_P90 = 1.2816

# Standard deviation floor, in natural log units, for groups with no variance (e.g. flat fares).
_MIN_DEVIATION = 0.08


def _log_ratio_signals() -> dict[str, Column]:
    """Build the log-ratio signals. Offsets prevent extreme values for very short or free trips."""
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    extra_charges = (
        F.greatest(name, F.lit(0.0)) for name in ("surcharge_amount", "tolls_amount")
    )
    return {
        "detour": F.log((miles + 0.2) / (F.col("straight_miles") + 0.2)),
        "speed": F.log((miles + 0.2) / (F.col("trip_duration_min") + 1)),
        "fare_per_mile": F.log((fare + 1) / (miles + 1)),
        "tip": F.log1p(F.col("tip_amount") / (fare + 1)),
        "total": F.log1p("total_amount")
        - F.log1p(sum(extra_charges, fare + F.col("tip_amount"))),
    }


def _peer_group_keys() -> list[Column]:
    """Return a trip's peer group keys, ordered from the most specific to the global group."""
    return [
        F.xxhash64(F.lit(0), "band", "ratecode_id"),
        F.xxhash64(F.lit(1), "band"),
        F.lit(_GLOBAL_GROUP_KEY),
    ]


def _compute_peer_quantiles(
    trip_signals: DataFrame, signal_names: list[str], min_peers: int
) -> DataFrame:
    """Compute each signal's quantiles, as `ranges`, for every sufficiently large `peers` group.

    Quantiles come from histograms, so each trip is counted once however many groups it belongs to.
    """
    bins = F.array(
        *(F.rint(F.col(name) / _BIN_WIDTH).cast("long") for name in signal_names)
    )
    quantiles = F.percentile(F.col("bin") * _BIN_WIDTH, _QUANTILES, F.col("count"))
    ranges = (
        F.first(
            F.when(F.col("signal") == index, F.col("range")), ignorenulls=True
        ).alias(name)
        for index, name in enumerate(signal_names)
    )
    return (
        trip_signals.select(
            "band", "ratecode_id", F.posexplode(bins).alias("signal", "bin")
        )
        .groupBy("band", "ratecode_id", "signal", "bin")
        .count()
        .withColumn("peers", F.explode(F.array(*_peer_group_keys())))
        .groupBy("peers", "signal")
        .agg(F.sum("count").alias("trips"), quantiles.alias("range"))
        .filter((F.col("trips") >= min_peers) | (F.col("peers") == _GLOBAL_GROUP_KEY))
        .groupBy("peers")
        .agg(F.struct(*ranges).alias("ranges"))
    )


def compute_anomaly_scores(
    trips: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Compute each trip's `anomaly_score`, the `main_signal` behind it and an `is_anomaly` flag.

    The score is the largest absolute robust z-score of any signal, relative to the peer median.
    A trip whose peer group has fewer than `min_peers` trips falls back to a broader group.
    """
    signals = _log_ratio_signals()
    trip_signals = trips.withColumn(
        "straight_miles", straight_line_metres() / METRES_PER_MILE
    ).select(
        "trip_id",
        "ratecode_id",
        F.floor(F.log2(F.col("straight_miles") + 0.25)).alias("band"),
        *(expr.alias(name) for name, expr in signals.items()),
    )
    peer_quantiles = Lookup(
        _compute_peer_quantiles(trip_signals, list(signals), min_peers)
    )

    with_ranges = trip_signals.withColumn("ranges", F.lit(None))
    for peer_key in _peer_group_keys():
        keyed = with_ranges.withColumn("peers", peer_key)
        joined = peer_quantiles.attach(
            keyed, ["peers"], {"peers": "peers", "ranges": "wider"}
        )
        with_ranges = joined.withColumn("ranges", F.coalesce("ranges", "wider")).drop(
            "wider"
        )

    def robust_z_score(name: str) -> Column:
        low, median, high = (
            F.get(F.col("ranges")[name], i) for i in range(len(_QUANTILES))
        )
        tail_width = F.when(F.col(name) > median, high - median).otherwise(median - low)
        robust_stddev = F.greatest(tail_width / _Z_SCORE_P90, F.lit(_MIN_DEVIATION))
        return F.abs(F.col(name) - median) / robust_stddev

    score = F.greatest(*signals)
    return with_ranges.withColumns(
        {name: robust_z_score(name) for name in signals}
    ).select(
        "trip_id",
        score.alias("anomaly_score"),
        F.coalesce(*(F.when(F.col(name) == score, name) for name in signals)).alias(
            "main_signal"
        ),
        (score > threshold).alias("is_anomaly"),
    )
