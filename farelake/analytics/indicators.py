"""The seven indicator tables of the gold layer.

Each is built from *totals*: partial aggregates with a `trip_count` and additive sums. A single trip
is the finest grain (`trip_totals`), so a table is the same whether it is computed from trips, from
a shared pre-aggregated summary (`aggregate_totals`) or from streaming state.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import lookup_label
from farelake.functions.grid import REGION_PRECISION, cell_of
from farelake.functions.rounding import (
    exact_amount,
    exact_sum,
    round_amount,
    round_quotient,
    round_ratio,
)
from farelake.operators.months import months_as_dates, months_as_labels

# Portuguese dashboard labels for weekdays (1 is Sunday) and payment types.
WEEKDAY_NAMES = {
    1: "Domingo",
    2: "Segunda-feira",
    3: "Terca-feira",
    4: "Quarta-feira",
    5: "Quinta-feira",
    6: "Sexta-feira",
    7: "Sabado",
}
PAYMENT_NAMES = {
    1: "Cartao de credito",
    2: "Dinheiro",
    3: "Sem cobranca",
    4: "Disputa",
    5: "Desconhecido",
    6: "Viagem anulada",
}

PEAK_HOUR_COUNT = 5

# Grouping keys for all tables except `demand_by_region`: at most a few thousand groups per month.
SUMMARY_KEYS = ("pickup_month", "pickup_dayofweek", "pickup_hour", "payment_type")

_AMOUNT_COLUMNS = (
    "total_amount",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "trip_distance",
)
_ADDITIVE_COLUMNS = ("trip_count", "seconds", "speed_sum", "speed_count")


@cache
def _trip_measure_columns() -> tuple[Column, ...]:
    return (
        F.lit(1).alias("trip_count"),
        *(exact_amount(name).alias(name) for name in _AMOUNT_COLUMNS),
        F.rint(F.col("trip_duration_min") * 60).cast("long").alias("seconds"),
        F.col("avg_speed_mph").alias("speed_sum"),
        F.isnotnull("avg_speed_mph").cast("int").alias("speed_count"),
    )


@cache
def _sum_measure_columns() -> tuple[Column, ...]:
    return (
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        *(exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS),
    )


def trip_totals(trips: DataFrame) -> DataFrame:
    """Convert each silver trip to a totals row, with `pickup_month` as a date."""
    keys = (*SUMMARY_KEYS, "pickup_latitude", "pickup_longitude")
    return months_as_dates(trips).select(*keys, *_trip_measure_columns())


def aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Group totals by `keys` and sum each measure."""
    return totals.groupBy(*keys).agg(*_sum_measure_columns())


def _trip_count() -> Column:
    return F.sum("trip_count").alias("trip_count")


@cache
def _sum_amount(amount: str) -> Column:
    return round_amount(exact_sum(amount))


@cache
def _mean_amount(amount: str) -> Column:
    return round_amount(exact_sum(amount), divided_by=F.sum("trip_count"))


def _aggregate_by_month(
    totals: DataFrame, keys: Sequence[Column | str], *metrics: Column
) -> DataFrame:
    return months_as_labels(totals.groupBy("pickup_month", *keys).agg(*metrics))


def demand_by(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute trip count and mean total amount by month and `keys`."""
    return _aggregate_by_month(
        totals,
        keys,
        _trip_count(),
        _mean_amount("total_amount").alias("avg_total_amount"),
    )


def trips_by_hour(totals: DataFrame) -> DataFrame:
    """Compute trip count and mean total amount by month and hour of day."""
    return demand_by(totals, "pickup_hour")


def trips_by_weekday(
    totals: DataFrame, names: Mapping[int, str] = WEEKDAY_NAMES
) -> DataFrame:
    """Count trips by month and day of week, and add the weekday name."""
    counts = _aggregate_by_month(totals, ["pickup_dayofweek"], _trip_count())
    return counts.withColumn("weekday_name", lookup_label("pickup_dayofweek", names))


def revenue_by_period(totals: DataFrame) -> DataFrame:
    """Aggregate revenue, fares, tips and tolls by month. Tolls are null if null for every trip."""
    metrics = (
        _trip_count(),
        _sum_amount("total_amount").alias("total_revenue"),
        _sum_amount("fare_amount").alias("total_fare"),
        _sum_amount("tip_amount").alias("total_tips"),
        _sum_amount("tolls_amount").alias("total_tolls"),
        _mean_amount("tip_amount").alias("avg_tip"),
    )
    return _aggregate_by_month(totals, [], *metrics)


def distance_duration_stats(totals: DataFrame) -> DataFrame:
    """Compute mean distance, duration and speed by month. Speed is the mean of per-trip speeds."""
    minutes = round_ratio(F.sum("seconds"), divided_by=F.sum("trip_count") * 60)
    speed = round_quotient(F.try_divide(F.sum("speed_sum"), F.sum("speed_count")))
    metrics = (
        _mean_amount("trip_distance").alias("avg_trip_distance_miles"),
        minutes.alias("avg_trip_duration_min"),
        speed.alias("avg_speed_mph"),
    )
    return _aggregate_by_month(totals, [], *metrics)


def demand_by_region(totals: DataFrame, precision: int = REGION_PRECISION) -> DataFrame:
    """Compute trip count and mean total amount by month and pickup cell."""
    return demand_by(totals, *cell_of("pickup", precision))


def payment_type_distribution(
    totals: DataFrame, names: Mapping[int, str] = PAYMENT_NAMES
) -> DataFrame:
    """Compute trip count, mean tip and revenue by month and payment type.

    Null and unmapped payment types are included.
    """
    metrics = (
        _trip_count(),
        _mean_amount("tip_amount").alias("avg_tip"),
        _sum_amount("total_amount").alias("total_revenue"),
    )
    payments = _aggregate_by_month(totals, ["payment_type"], *metrics)
    return payments.withColumn(
        "payment_type_label", lookup_label("payment_type", names)
    )


def rank_hours(hourly: DataFrame, *keys: str) -> DataFrame:
    """Add each hour's `rank` in its group by descending trip count; ties go to the earlier hour."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("trip_count"), "pickup_hour")
    return hourly.withColumn("rank", F.row_number().over(rank_window))


def peak_hours(totals: DataFrame, count: int = PEAK_HOUR_COUNT) -> DataFrame:
    """Return the `count` busiest hours of the day for each month."""
    hourly = _aggregate_by_month(totals, ["pickup_hour"], _trip_count())
    return rank_hours(hourly, "pickup_month").filter(F.col("rank") <= count)
