"""Trip duration prediction from features available at pickup."""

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
from farelake.operators.cleaning import DEFAULT_LIMITS


@dataclass(frozen=True)
class DurationModel:
    """A log-linear regression of trip duration on route features and time of week."""

    route: RouteFeatures
    log_minutes: AdditiveModel

    @classmethod
    def fit(
        cls, trips: DataFrame, options: FitOptions = DEFAULT_FIT
    ) -> "DurationModel":
        """Fit the model on completed trips."""
        route = RouteFeatures.fit(trips)
        return cls(
            route,
            fit_log_linear(trips, route.columns, F.log("trip_duration_min"), options),
        )

    def minutes(self) -> Column:
        """Return the predicted duration in minutes, clamped to the valid trip duration range."""
        min_minutes, max_minutes = (
            F.lit(seconds / 60) for seconds in DEFAULT_LIMITS.duration_seconds
        )
        estimate = F.exp(self.log_minutes.score(self.route.columns))
        return F.greatest(min_minutes, F.least(max_minutes, estimate))


def backtest_duration(trips: DataFrame, cutoff: date) -> BacktestResult:
    """Evaluate the model on trips from `cutoff` onward, with the training median as a baseline."""
    train_df, test_df = split_train_test(trips, cutoff)
    actual = F.col("trip_duration_min")
    predicted = DurationModel.fit(train_df).minutes().alias("predicted_duration_min")
    predictions = test_df.select("trip_id", actual, predicted)

    def median_absolute_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(actual - prediction), 0.5)

    (train_median,) = train_df.agg(F.percentile_approx(actual, 0.5)).first()
    metrics_df = predictions.agg(
        F.count("*").alias("trips"),
        median_absolute_error(F.col("predicted_duration_min")).alias(
            "median_error_min"
        ),
        median_absolute_error(F.lit(train_median)).alias("baseline_median_error_min"),
    )
    return build_backtest_result("duration model", predictions, metrics_df)
