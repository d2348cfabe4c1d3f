"""Metadata derived from file names in the landing directory."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import as_column

DELIVERY_SUFFIX = ".csv"
UNKNOWN_MONTH = "unknown"
_MONTH_PATTERN = r"[0-9]{4}-[0-9]{2}"


def is_delivery(name: Column | str) -> Column:
    """Check whether a relative landing path is ingested. Only top-level `.csv` files are."""
    name = as_column(name)
    return name.endswith(DELIVERY_SUFFIX) & ~name.contains("/")


def delivery_month(name: Column | str) -> Column:
    """Extract the first `yyyy-MM` in a file name, even if invalid, or return `unknown`."""
    return F.coalesce(
        F.regexp_substr(name, F.lit(_MONTH_PATTERN)), F.lit(UNKNOWN_MONTH)
    )


def delivery_month_of(name: str) -> str:
    """Extract a file name's month in plain Python, using the same rules as `delivery_month`."""
    matches = re.findall(_MONTH_PATTERN, name)
    return matches[0] if matches else UNKNOWN_MONTH
