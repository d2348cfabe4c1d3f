"""Binary classification of generous tips on card-paid trips."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.analytics.revenue import filter_tip_eligible_trips
from farelake.functions.grid import REGION_PRECISION, cell_id_of
from farelake.functions.rounding import to_scaled_integer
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
    TimeSlots,
    fit_additive,
)
from farelake.operators.joins import Lookup

GENEROUS_TIP_PERCENT = 18

_SCORE_BINS = 1_000

# Use coarse slots, since estimating hourly effects from a binary label needs a very large sample.
_DAYPART_SLOTS = TimeSlots(hours=6)

# Prior standard deviation of the per-neighbourhood log-odds adjustment.
_NEIGHBOURHOOD_DEVIATION = 0.5


def is_generous() -> Column:
    """Check whether the tip is at least `GENEROUS_TIP_PERCENT` of the fare, in integer cents."""
    tip_cents = to_scaled_integer("tip_amount", 2)
    fare_cents = to_scaled_integer("fare_amount", 2)
    return tip_cents * 100 >= fare_cents * GENEROUS_TIP_PERCENT


def _build_features(route: RouteFeatures) -> list[Column]:
    """Build trip, passenger and location features. Omit tip and total to avoid target leakage."""
    numeric_cols = (
        "fare_amount",
        "trip_distance",
        "trip_duration_min",
        "passenger_count",
    )
    return [
        *map(F.log1p, numeric_cols),
        route.remoteness("pickup"),
        route.remoteness("dropoff"),
    ]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_pickup_cell(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_cell", cell_id_of("pickup", REGION_PRECISION))


@dataclass(frozen=True)
class TipModel:
    """A logistic regression on trip features and time of week, adjusted per pickup cell."""

    route: RouteFeatures
    log_odds: AdditiveModel
    neighbourhoods: Lookup

    @classmethod
    def fit(
        cls, card_trips: DataFrame, options: FitOptions = DEFAULT_FIT
    ) -> "TipModel":
        """Fit the model on trips with recorded tips.

        Each cell's adjustment is one Newton step on the regression residuals in that cell, with a
        Gaussian prior that shrinks it toward zero for cells with few trips.
        """
        route = RouteFeatures.fit(card_trips)
        features = _build_features(route)
        log_odds = fit_additive(
            card_trips,
            features,
            is_generous(),
            "binomial",
            _DAYPART_SLOTS,
            options=options,
        )

        probability = F.col("expected")
        residual_sum = F.sum(is_generous().cast("int") - probability)
        posterior_precision = (
            F.sum(probability * (1 - probability)) + _NEIGHBOURHOOD_DEVIATION**-2
        )
        adjustments = (
            _with_pickup_cell(card_trips)
            .withColumn("expected", _sigmoid(log_odds.score(features)))
            .groupBy("_cell")
            .agg((residual_sum / posterior_precision).alias("_adjustment"))
        )
        return cls(route, log_odds, Lookup(adjustments))

    def score(self, trips: DataFrame) -> DataFrame:
        """Add the `probability` of a generous tip. Unseen cells get no adjustment."""
        adjustment = F.coalesce("_adjustment", F.lit(0.0))
        log_odds = self.log_odds.score(_build_features(self.route)) + adjustment
        return (
            self.neighbourhoods.attach(_with_pickup_cell(trips), ["_cell"])
            .withColumn("probability", _sigmoid(log_odds))
            .drop("_cell", "_adjustment")
        )


def backtest_tips(trips: DataFrame, cutoff: date) -> BacktestResult:
    """Score card trips from `cutoff` onward and report ranking and calibration metrics."""
    train_df, test_df = split_train_test(filter_tip_eligible_trips(trips), cutoff)
    scored = TipModel.fit(train_df).score(test_df)
    predictions = scored.select(
        "trip_id", is_generous().alias("is_generous"), "probability"
    )
    return build_backtest_result(
        "tip model", predictions, compute_ranking_metrics(predictions)
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the observed positive rate and the mean predicted probability.

    AUC is computed from a histogram of the scores to avoid a global sort of the trips.
    """
    histogram = predictions.groupBy(
        F.floor(F.col("probability") * _SCORE_BINS).alias("bin")
    ).agg(
        F.count_if("is_generous").alias("hits"),
        F.count_if(~F.col("is_generous")).alias("misses"),
        F.sum("probability").alias("expected"),
    )

    def add_bin(acc: Column, score_bin: Column) -> Column:
        concordant_pairs = acc.ordered + score_bin.hits * (
            acc.misses + score_bin.misses / 2
        )
        return F.struct(
            concordant_pairs.alias("ordered"),
            (acc.misses + score_bin.misses).alias("misses"),
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("bin", "hits", "misses")))
    initial_acc = F.struct(F.lit(0.0).alias("ordered"), F.lit(0.0).alias("misses"))
    positives = F.sum("hits").cast("double")
    negatives = F.sum("misses")
    return histogram.agg(
        F.try_divide(
            F.aggregate(sorted_bins, initial_acc, add_bin).ordered,
            positives * negatives,
        ).alias("auc"),
        (positives / (positives + negatives)).alias("generous_share"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
    )
