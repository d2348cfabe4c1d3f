"""Prediction intervals for upfront fare quotes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.models.backtest import (
    BacktestResult,
    build_backtest_result,
    split_train_test,
)
from farelake.models.features import RouteFeatures
from farelake.models.linear import (
    DEFAULT_FIT,
    AdditiveModel,
    FitOptions,
    fit_log_linear,
)
from farelake.operators.joins import Lookup


@dataclass(frozen=True)
class FareModel:
    """Predicts a fixed fare for inferred flat-rate codes and an interval for metered trips.

    The interval comes from a regression on log fare, offset by quantiles of its residuals.
    """

    flat_rates: Lookup
    route: RouteFeatures
    log_fare: AdditiveModel
    error_range: tuple[float, float]

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        coverage: float = 0.8,
        min_flat_rate_trips: int = 10,
        options: FitOptions = DEFAULT_FIT,
    ) -> "FareModel":
        """Fit prediction intervals that contain a `coverage` fraction of the metered fares.

        A rate code with fewer than `min_flat_rate_trips` trips is treated as metered, even if its
        fares are identical.
        """
        quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
        flat_rates = Lookup(
            _find_flat_rates(trips, quantile_levels, min_flat_rate_trips)
        )
        metered_trips = flat_rates.attach(trips, ["ratecode_id"]).filter(
            F.isnull("flat_fare")
        )

        route = RouteFeatures.fit(trips)
        features = route.columns
        label = F.log1p("fare_amount")
        log_fare = fit_log_linear(metered_trips, features, label, options)
        residuals = metered_trips.select(
            (label - log_fare.score(features)).alias("error")
        )
        (error_range,) = residuals.agg(
            F.percentile_approx("error", quantile_levels)
        ).first()
        return cls(flat_rates, route, log_fare, tuple(error_range or (0.0, 0.0)))

    def quote(self, trips: DataFrame) -> DataFrame:
        """Add `fare_low` and `fare_high`. Null and unseen rate codes are treated as metered."""

        def fare_bound(residual: float) -> Column:
            metered_fare = F.greatest(
                F.expm1(F.col("_log_fare") + residual), F.lit(0.0)
            )
            return F.coalesce("flat_fare", F.rint(metered_fare * 100) / 100)

        low, high = self.error_range
        return (
            self.flat_rates.attach(trips, ["ratecode_id"])
            .withColumn("_log_fare", self.log_fare.score(self.route.columns))
            .withColumns({"fare_low": fare_bound(low), "fare_high": fare_bound(high)})
            .drop("_log_fare", "flat_fare")
        )


def _find_flat_rates(
    trips: DataFrame, quantile_levels: list[float], min_trips: int
) -> DataFrame:
    low, high = F.get("fares", 0), F.get("fares", 1)
    return (
        trips.groupBy("ratecode_id")
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("fare_amount", quantile_levels).alias("fares"),
        )
        .filter((F.col("trips") >= min_trips) & (low == high))
        .select("ratecode_id", low.alias("flat_fare"))
    )


def backtest_fares(trips: DataFrame, cutoff: date) -> BacktestResult:
    """Quote fares for trips from `cutoff` onward and report interval coverage and mean width."""
    train_df, test_df = split_train_test(trips, cutoff)
    quotes = FareModel.fit(train_df).quote(test_df)
    fare = F.col("fare_amount")
    low = F.col("fare_low")
    high = F.col("fare_high")
    metrics_df = quotes.agg(
        F.count("*").alias("trips"),
        F.avg(fare.between(low, high).cast("int")).alias("coverage"),
        F.avg(high - low).alias("mean_width"),
    )
    return build_backtest_result(
        "fare model", quotes.select("trip_id", fare, low, high), metrics_df
    )
