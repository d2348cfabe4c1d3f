"""Helpers for evaluating models with a time-based train/test split."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schema import PICKUP_TIME

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predicted and actual values, with evaluation metrics. A metric over zero rows is None."""

    predictions: DataFrame
    quality: dict[str, float | None]


def split_train_test(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into a training set before `cutoff` and a test set of the rest."""
    is_before_cutoff = F.col(PICKUP_TIME) < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def build_backtest_result(
    model_name: str, predictions: DataFrame, metrics_df: DataFrame
) -> BacktestResult:
    """Collect and log the single row of `metrics_df`, and return it with the predictions."""
    metrics = metrics_df.first().asDict()
    log.info("Quality of the %s on held-out trips: %s", model_name, metrics)
    return BacktestResult(predictions, metrics)
