"""Small helpers for naming and combining columns."""

import operator
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_RANGE = range(-(2**63), 2**63)


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as built-in Spark functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match the condition, or return 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


@cache
def fingerprint(*names: str) -> Column:
    """Return a 64-bit hash of the columns, to shuffle instead of them when only equality matters.

    Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    return F.xxhash64(*map(quoted, names), *(F.isnull(quoted(name)) for name in names))


def min_id_by(
    id_col: str, order: Column, max_order: int, id_range: range = _LONG_RANGE
) -> Column:
    """Aggregate to the id of the row with the smallest `order`, an integer up to `max_order`.

    Ties are broken by lowest id. Order and id are packed into one number, because taking the
    minimum of a struct forces a sort-based aggregation. If `id_range` is small enough, the packed
    value is a long, which is far cheaper than a decimal.
    """
    id_count = id_range.stop - id_range.start
    if (max_order + 1) * id_count in _LONG_RANGE:
        packed = order.cast("long") * id_count + (F.col(id_col) - id_range.start)
    else:
        packed = order.cast("decimal(16,0)") * F.lit(Decimal(id_count)) + F.col(id_col)
    return F.min_by(id_col, packed)


def lookup_label(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Look up a code's label in a small static mapping. Null or unknown codes return null."""
    keys = F.lit(list(labels)).cast("array<int>")
    values = F.lit(list(labels.values())).cast("array<string>")
    return F.try_element_at(F.map_from_arrays(keys, values), as_column(code))
