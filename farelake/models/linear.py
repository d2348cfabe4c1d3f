"""Additive models with a weight per numeric feature and an effect per weekday or weekend time slot.

Trips are first binned by feature value, and each bin is averaged into one weighted example. This
takes a single pass, and the size of the MLlib training set depends on the range of the features
rather than the number of trips. Scoring is a plain column expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import floor_div
from farelake.sources.scratch import measured_checkpoint

_WEEKEND = (1, 7)
_RIDGE = 1e-3


@dataclass(frozen=True)
class FitOptions:
    """Binning and outlier options for training, independent of the number of trips.

    Trips whose features fall in the same bins of `bin_width` form one example. Features are
    log-scaled, so by default values in a bin differ by at most a factor of about 1.6. The second
    pass of a log-linear fit excludes trips whose first-pass prediction is off by a factor of
    `outlier_factor` or more; infinity keeps all trips.
    """

    bin_width: float = 0.5
    outlier_factor: float = 2.5


DEFAULT_FIT = FitOptions()


@dataclass(frozen=True)
class TimeSlots:
    """Separate weekday and weekend time slots of length `hours`, which must divide 24."""

    hours: int

    @property
    def count(self) -> int:
        """The number of slots."""
        return 2 * 24 // self.hours

    def of_pickup(self) -> Column:
        """Return the zero-based slot index of a trip's pickup time."""
        weekend_offset = F.when(
            F.col("pickup_dayofweek").isin(*_WEEKEND), 24
        ).otherwise(0)
        return floor_div(F.col("pickup_hour") + weekend_offset, self.hours).cast("int")


HOURLY = TimeSlots(hours=1)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. `weights` are in the same order as the training features."""

    intercept: float
    weights: list[float]
    slots: TimeSlots
    slot_effects: list[float]

    def score(self, features: Sequence[Column]) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return sum(
            terms,
            F.get(F.lit(self.slot_effects), self.slots.of_pickup()) + self.intercept,
        )


def _build_training_examples(
    trips: DataFrame,
    features: Sequence[Column],
    label: Column,
    slots: TimeSlots,
    bin_width: float,
) -> DataFrame:
    feature_names = [f"feature_{i}" for i in range(len(features))]
    feature_means = F.array(*map(F.avg, feature_names))
    all_slots = F.sequence(F.lit(0), F.lit(slots.count - 1))
    one_hot = F.transform(
        all_slots, lambda slot: (slot == F.col("slot")).cast("double")
    )
    return (
        trips.select(slots.of_pickup(), label.cast("double"), *features)
        .toDF("slot", "label", *feature_names)
        .groupBy("slot", *(F.floor(F.col(name) / bin_width) for name in feature_names))
        .agg(
            F.concat(feature_means, one_hot).alias("features"),
            F.avg("label").alias("label"),
            F.count("label").alias("weight"),
        )
        .filter("weight > 0")
        .select(array_to_vector(F.col("features")).alias("features"), "label", "weight")
    )


def fit_additive(
    trips: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str = "gaussian",
    slots: TimeSlots = HOURLY,
    fallback: AdditiveModel | None = None,
    options: FitOptions = DEFAULT_FIT,
) -> AdditiveModel:
    """Fit a `gaussian` or `binomial` GLM on the trips with a non-null label.

    If there are none, return `fallback` if given, or else a model with all-zero coefficients.
    """
    examples = _build_training_examples(
        trips, features, label, slots, options.bin_width
    )
    examples, counts = measured_checkpoint(examples, examples=F.count("*"))
    if not counts.examples:
        return fallback or AdditiveModel(
            0.0, [0.0] * len(features), slots, [0.0] * slots.count
        )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE, tol=1e-2
    )
    model = estimator.fit(examples)
    coefs = model.coefficients.toArray().tolist()
    return AdditiveModel(
        model.intercept, coefs[: len(features)], slots, coefs[len(features) :]
    )


def fit_log_linear(
    trips: DataFrame,
    features: Sequence[Column],
    log_label: Column,
    options: FitOptions = DEFAULT_FIT,
) -> AdditiveModel:
    """Fit a log-scaled label by least squares, then refit without trips that have large residuals.

    The silver layer still contains extreme fares and speeds, which would otherwise bias the model.
    """
    initial_model = fit_additive(trips, features, log_label, options=options)
    is_inlier = F.abs(log_label - initial_model.score(features)) < math.log(
        options.outlier_factor
    )
    inlier_label = F.when(is_inlier, log_label)
    return fit_additive(
        trips, features, inlier_label, fallback=initial_model, options=options
    )
