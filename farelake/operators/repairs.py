"""Repair rejected rows whose errors have an unambiguous correction.

Nothing is estimated: sign-flipped or swapped coordinates are restored, a dropoff dated one day
early or up to two days late is shifted, and a single missing amount is derived from the others.
Errors with several possible causes, such as a dropoff minutes before the pickup, are not repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import SECONDS_PER_DAY
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    QualityLimits,
    duration_seconds,
    filter_without_pushdown,
    is_valid,
    parse_raw_rows,
)
from farelake.schema import DROPOFF_TIME, TOTAL_AMOUNT_COMPONENTS

# Beyond this many decimal places, a sum of amounts is floating-point noise.
_AMOUNT_DECIMALS = 8

# Known meter errors in the dropoff date, in days. Positive means too late.
_DROPOFF_DAY_OFFSETS = (-1, 1, 2)


def repair_rejected_rows(
    raw: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return rejected rows that are valid after repair, parsed and with `repaired_columns`."""
    corrections = _coordinate_corrections("pickup", limits) | _coordinate_corrections(
        "dropoff", limits
    )
    corrections |= {DROPOFF_TIME: _dropoff_correction(limits)} | _amount_corrections()
    names = (F.when(F.isnotnull(value), name) for name, value in corrections.items())
    corrected = {name: F.coalesce(value, name) for name, value in corrections.items()}

    rejected = filter_without_pushdown(parse_raw_rows(raw), ~is_valid(limits))
    repaired = rejected.withColumns(
        {**corrected, "repaired_columns": F.concat_ws(",", *names)}
    )
    return filter_without_pushdown(repaired, is_valid(limits))


def _coordinate_corrections(prefix: str, limits: QualityLimits) -> dict[str, Column]:
    """Return corrected pickup or dropoff coordinates, or null where no correction applies."""
    lat_col = f"{prefix}_latitude"
    lon_col = f"{prefix}_longitude"

    def fix_sign(name: str, bounds: tuple[float, float]) -> Column:
        in_bounds = F.col(name).between(*bounds)
        negated_in_bounds = (-F.col(name)).between(*bounds)
        return F.when(in_bounds, F.col(name)).when(negated_in_bounds, -F.col(name))

    def fix_coord(name: str, bounds: tuple, other: str, other_bounds: tuple) -> Column:
        unswapped = F.when(
            F.isnotnull(fix_sign(other, other_bounds)), fix_sign(name, bounds)
        )
        swapped = F.when(
            F.isnotnull(fix_sign(name, other_bounds)), fix_sign(other, bounds)
        )
        return F.nullif(F.coalesce(unswapped, swapped), F.col(name))

    lat_spec = (lat_col, limits.latitude)
    lon_spec = (lon_col, limits.longitude)
    return {
        lat_col: fix_coord(*lat_spec, *lon_spec),
        lon_col: fix_coord(*lon_spec, *lat_spec),
    }


def _dropoff_correction(limits: QualityLimits) -> Column:
    def in_range(days_late: int) -> Column:
        return (duration_seconds() - days_late * SECONDS_PER_DAY).between(
            *limits.duration_seconds
        )

    days_late = F.when(
        ~in_range(0),
        F.coalesce(*(F.when(in_range(days), days) for days in _DROPOFF_DAY_OFFSETS)),
    )
    return F.col(DROPOFF_TIME) - F.expr("INTERVAL '1' DAY") * days_late


def _amount_corrections() -> dict[str, Column]:
    """Derive the fare, tip or total from the other amounts when it is the only one missing."""
    derived = {
        name: F.col("total_amount")
        - sum(F.col(part) for part in TOTAL_AMOUNT_COMPONENTS if part != name)
        for name in ("fare_amount", "tip_amount")
    }
    derived["total_amount"] = sum(map(F.col, TOTAL_AMOUNT_COMPONENTS))
    return {
        name: F.when(F.isnull(name), F.round(value, _AMOUNT_DECIMALS))
        for name, value in derived.items()
    }
