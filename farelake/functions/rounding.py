"""Round and sum doubles with the same results as exact decimal arithmetic.

Amounts are stored as doubles, but reports must round 1.005 to 1.01 and must not depend on row
order. Casting each value to `decimal` would achieve that at the cost of a string conversion and
an allocation per value. These functions use only floating-point operations per row, and use
decimals once per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import as_column

_RESIDUE_PER_HUNDREDTH = 1_000_000
_LARGEST_EXACT_INTEGER = float(2**53)


def to_scaled_integer(value: Column | str, decimals: int) -> Column:
    """Convert a value to integer units of `10 ** -decimals`, rounding half away from zero.

    The value is compared directly with the midpoint rather than scaled and rounded, so 40.745
    gives 4075 even though the nearest double is just below 40.745. The result is a double.
    """
    value = as_column(value)
    scale = 10.0**decimals
    magnitude = F.abs(value)
    floored = F.floor(magnitude * scale).cast("double")
    return (
        F.signum(value)
        * (floored + (magnitude >= (floored + 0.5) / scale).cast("double"))
        + 0.0
    )


def exact_amount(value: Column | str) -> Column:
    """Split a value with up to eight decimals into a struct of hundredths and a residue.

    Both fields are integers stored as doubles, so their sums are exact below 2 ** 53.
    """
    scaled = as_column(value) * 100.0
    hundredths = F.rint(scaled)
    residue = F.rint((scaled - hundredths) * _RESIDUE_PER_HUNDREDTH)
    return F.struct(hundredths.alias("hundredths"), residue.alias("residue"))


def exact_sum(amount: Column | str) -> Column:
    """Sum `exact_amount` structs field by field, ignoring nulls."""
    amount = as_column(amount)
    return F.struct(
        F.sum(amount["hundredths"]).alias("hundredths"),
        F.sum(amount["residue"]).alias("residue"),
    )


def round_amount(amount: Column, divided_by: Column | int = 1) -> Column:
    """Round an exact amount, optionally divided by a count, half away from zero to two decimals.

    Falls back to floating-point arithmetic outside the exact integer range of doubles, so an
    extreme fare cannot fail a job with an overflow.
    """
    hundredths = amount["hundredths"]
    divisor = F.lit(divided_by)
    residue = amount["residue"].try_cast("decimal(20,0)")
    numerator = hundredths.try_cast("decimal(20,0)") * _RESIDUE_PER_HUNDREDTH + residue
    denominator = divisor.cast("decimal(20,0)") * _RESIDUE_PER_HUNDREDTH
    rounded = _divide_half_up(numerator, denominator)
    return F.when(
        F.abs(hundredths) < _LARGEST_EXACT_INTEGER, rounded / 100.0
    ).otherwise(F.round(hundredths / 100.0 / divisor, 2))


def round_ratio(numerator: Column, divided_by: Column) -> Column:
    """Round the exact quotient of two integers half away from zero to two decimals."""
    return _divide_half_up(numerator.cast("decimal(20,0)") * 100, divided_by) / 100.0


def _divide_half_up(numerator: Column, denominator: Column) -> Column:
    half_units = F.call_function("div", numerator * 2, denominator)
    return half_units - F.call_function("div", half_units, F.lit(2))


def round_quotient(value: Column) -> Column:
    """Round a quotient to two decimals, first removing floating-point error that can mask a tie."""
    return F.round(F.round(value, 10), 2)
