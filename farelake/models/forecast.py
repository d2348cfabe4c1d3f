"""Week-ahead forecasts of daily pickups per grid cell.

Daily counts for a single cell are too noisy to extrapolate, so the forecast is the citywide mean
for that weekday times the cell's share of all trips. Cells with enough trips also get their own
weekly seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import sum_if
from farelake.functions.grid import REGION_PRECISION, cell_from_id, cell_id_of
from farelake.models.backtest import BacktestResult, build_backtest_result
from farelake.operators.joins import Lookup
from farelake.sources.scratch import checkpoint, materialize

HORIZON_DAYS = 7

# A day is normal if its trip count is within these multiples of its weekday's weighted median.
NORMAL_DEMAND_RANGE = (0.5, 1.5)

# Prior strength: the trip count at which cell and citywide weekly seasonality have equal weight.
_PATTERN_PRIOR_TRIPS = 400


def count_daily_pickups(
    trips: DataFrame, precision: int = REGION_PRECISION
) -> DataFrame:
    """Count `trips` per `cell` and `day`. Combinations with no trips are omitted."""
    return trips.groupBy(
        cell_id_of("pickup", precision).alias("cell"), F.col("pickup_date").alias("day")
    ).agg(F.count("*").alias("trips"))


def _select_normal_days(
    history: DataFrame, ordinary_range: tuple[float, float]
) -> DataFrame:
    """Return all normal-demand days in the full history, with their `weekday` and `city_trips`.

    Each day is compared with the trip-weighted median for its weekday, not the unweighted median.
    This excludes storms and special events as well as the many nearly empty days caused by bad
    timestamps. Days in undelivered months have no rows, so they never count as zero demand.
    """
    weekday_window = Window.partitionBy("weekday")
    city_trips = F.col("city_trips")
    cumulative_trips = F.sum(city_trips).over(weekday_window.orderBy(city_trips))
    is_past_median = cumulative_trips * 2 >= F.sum(city_trips).over(weekday_window)
    return (
        history.groupBy("day", F.dayofweek("day").alias("weekday"))
        .agg(F.sum("trips").alias("city_trips"))
        .withColumn("is_past_median", is_past_median)
        .withColumn(
            "usual",
            F.min(F.when(F.col("is_past_median"), city_trips)).over(weekday_window),
        )
        .filter((city_trips / F.col("usual")).between(*ordinary_range))
        .select("day", "weekday", "city_trips")
    )


def forecast_week(
    history: DataFrame,
    start_date: date,
    ordinary_range: tuple[float, float] = NORMAL_DEMAND_RANGE,
) -> DataFrame:
    """Forecast `predicted_trips` per `cell` and `day` for the week beginning on `start_date`.

    `history` is the output of `count_daily_pickups`. The forecast uses every day whose trip count
    is within `ordinary_range` times its weekday's weighted median. A range from 0 to infinity also
    includes outlier days caused by storms, special events and bad timestamps.
    """
    normal_days = Lookup(_select_normal_days(history, ordinary_range))
    weekday_rows = (
        normal_days.table.groupBy("weekday")
        .agg(F.sum("city_trips"), F.count("*"))
        .collect()
    )
    totals_by_weekday = {
        weekday: (num_trips, num_days) for weekday, num_trips, num_days in weekday_rows
    }
    total_trips = sum(num_trips for num_trips, _ in totals_by_weekday.values())
    total_days = sum(num_days for _, num_days in totals_by_weekday.values())

    cell_trips = sum_if(F.isnotnull("weekday"), "trips")
    daily_forecasts = []
    for day in (start_date + timedelta(offset) for offset in range(HORIZON_DAYS)):
        weekday = day.isoweekday() % 7 + 1
        if weekday in totals_by_weekday:
            weekday_trips, num_days = totals_by_weekday[weekday]
            expected = cell_trips * (weekday_trips / total_trips)
            observed = sum_if(F.col("weekday") == weekday, "trips")
            seasonal_factor = (observed + _PATTERN_PRIOR_TRIPS) / (
                expected + _PATTERN_PRIOR_TRIPS
            )
            predicted = expected * seasonal_factor / num_days
        else:
            predicted = cell_trips / max(total_days, 1)
        daily_forecasts.append(
            F.struct(F.lit(day).alias("day"), predicted.alias("predicted_trips"))
        )

    grouped_by_cell = normal_days.attach(history, ["day"]).groupBy("cell")
    return grouped_by_cell.agg(F.array(*daily_forecasts).alias("week")).select(
        "cell", F.inline("week")
    )


def backtest_forecast(
    trips: DataFrame,
    start_date: date,
    precision: int = REGION_PRECISION,
    ordinary_range: tuple[float, float] = NORMAL_DEMAND_RANGE,
) -> BacktestResult:
    """Backtest the week from `start_date` against a seasonal naive (previous week) baseline."""
    daily_counts = materialize(count_daily_pickups(trips, precision))
    lagged_counts = daily_counts.withColumn("day", F.date_add("day", HORIZON_DAYS))
    in_horizon = F.col("day").between(
        start_date, start_date + timedelta(HORIZON_DAYS - 1)
    )

    eval_df = forecast_week(
        daily_counts.filter(F.col("day") < start_date), start_date, ordinary_range
    )
    for name, counts in (
        ("actual_trips", daily_counts),
        ("repeated_trips", lagged_counts),
    ):
        counts = counts.filter(in_horizon).withColumnRenamed("trips", name)
        eval_df = eval_df.join(counts, ["cell", "day"], "left").fillna({name: 0})
    eval_df = checkpoint(eval_df)

    metrics_df = eval_df.agg(
        *(
            F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_trips")) ** 2)).alias(
                name
            )
            for name, prediction_col in (
                ("rmse", "predicted_trips"),
                ("baseline_rmse", "repeated_trips"),
            )
        )
    )
    predictions = eval_df.select(
        *cell_from_id("cell", precision, "pickup_"),
        F.col("day").alias("forecast_date"),
        "actual_trips",
        "predicted_trips",
    )
    return build_backtest_result("demand forecast", predictions, metrics_df)
